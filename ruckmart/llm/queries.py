"""Queries that run each operator on a full table from a data folder, using production settings."""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruckmart.llm import chat, mixing, packing, pii, quality, warc
from ruckmart.llm.batches import use_small_batches
from ruckmart.llm.graph_search import GraphIndex
from ruckmart.llm.jaccard_join import jaccard_components
from ruckmart.llm.substring_dedup import remove_repeated_windows
from ruckmart.llm.suffix_dedup import remove_repeated_passages
from ruckmart.llm.words import word_count
from ruckmart.runtime import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each embedding whose `vec_id` is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % 100 == 0), k=10
    )


def summarize_removals(deduplicated_df: DataFrame) -> DataFrame:
    """Return each document's total and removed word counts, and a SHA-256 digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "
        )
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping first occurrences, and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=50
    )


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences; return removal counts and remaining-text digests."""
    return summarize_removals(
        remove_repeated_windows(read_table(spark, folder, "documents"), window=20)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a five-word shingle Jaccard similarity of at least 0.8."""
    return jaccard_components(read_table(spark, folder, "documents"))


def plan_standard_mix(documents: DataFrame, whole_documents: bool) -> DataFrame:
    """Plan a mix with source weights cycling 3, 1, 2, a budget of 150% of all words, and at most two uses per text."""
    use_small_batches(documents.sparkSession)
    return mixing.plan_mix(
        documents,
        sources=F.array("source"),
        size=word_count(F.col("text")),
        weights=lambda sources: list(islice(cycle((3, 1, 2)), len(sources))),
        budget=1.5,
        max_repeats=2,
        whole_documents=whole_documents,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    plan_df = plan_standard_mix(
        read_table(spark, folder, "documents"), whole_documents=False
    )
    share = F.col("shares")[0]
    source_columns = [share[name].alias(name) for name in ("source_size", "target")]
    return plan_df.select(
        "document.doc_id",
        "size",
        *source_columns,
        "taken",
        share["source"].alias("source"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model on the labels and return each document's metrics and filter decision."""
    documents = read_table(spark, folder, "documents")
    model = quality.train_quality_model(documents, read_table(spark, folder, "labels"))
    return quality.assess_documents(documents, model)


def pack_standard_sequences(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return their chunks, each with a checksum.

    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = packing.pack_documents(
        documents, tokenizer_path, END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))
    leading_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return chunks_df.select(*leading_columns, "padded_length", "copy", "ids")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document chunk in the packed sequences."""
    return pack_standard_sequences(read_table(spark, folder, "documents")).drop("ids")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's span counts and digest for the four base PII kinds, plus all its detected spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in pii.RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, then read back and summarize the records."""
    archive_folder = scratch_folder(spark)
    warc.write_archives(read_table(spark, folder, "pages"), archive_folder)
    return warc.describe_payloads(warc.read_archives(spark, archive_folder))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and return counts and digests of each conversation's turns and loss target text.

    Unlike formatting, computing a digest requires the whole conversation in one row. Single-block conversations are
    hashed within their partition, so only the text of multi-block conversations is shuffled again.
    """

    def extract_loss_text(span: Column) -> Column:
        return chat.unescape(
            F.substr(
                "text",
                span["start"].cast("int") + 1,
                (span["end"] - span["start"]).cast("int"),
            )
        )

    def concat_ordered(order_by: str, text: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))[
                "text"
            ],
            "",
        )

    def compute_digest(name: str) -> Column:
        single_block_digest = F.max(F.when(F.col("blocks") == 1, F.sha2(name, 256)))
        multi_block_text = concat_ordered(
            "block", F.when(F.col("blocks") > 1, F.col(name))
        )
        return F.coalesce(single_block_digest, F.sha2(multi_block_text, 256)).alias(
            f"{name}_sha256"
        )

    new_turns = F.filter(
        chat.parse_turns(F.col("text")),
        lambda _, index: index >= F.col("repeated_turns"),
    )
    turn_strings = F.transform(
        "new_turns",
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    blocks_df = windows.withColumn("new_turns", new_turns).groupBy(
        "conv_id", "block", "blocks"
    )
    blocks_df = blocks_df.agg(
        F.sum(F.size("new_turns")).alias("n_turns"),
        concat_ordered("position", F.array_join(turn_strings, "")).alias("turns"),
        concat_ordered(
            "position", F.array_join(F.transform("loss_spans", extract_loss_text), "")
        ).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    return blocks_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        compute_digest("turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        compute_digest("loss"),
        *(F.sum(name).alias(name) for name in ("formatted_chars", "n_windows")),
    )

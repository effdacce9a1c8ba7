"""End-to-end tests for the corpus pipeline. The documents and the email address are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ruckmart.llm.steps import materialize_and_clean_shuffle
from tests.comparing import rows
from tests.llm.corpora import apply_random_edits, generate_text, table

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    documents = [
        (doc_id, generate_text(doc_id, 80), f"s{doc_id % 2}", None)
        for doc_id in range(40)
    ]
    documents += [
        (doc_id, generate_text(doc_id, 80).replace(" ", "$$$ "), "s0", 0)
        for doc_id in range(40, 60)
    ]
    documents += [
        (60, apply_random_edits(generate_text(1, 80), 0, 1), "s1", 0),
        (61, f"{generate_text(61, 60)} ann@example.org", None, 0),
    ]
    documents += [
        documents[0],
        (62, None, None, None),
        (63, "", "s1", 0),
        (None, generate_text(64, 50_000), "s9", 0),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 40)} for doc_id in range(0, 60, 2)
    ]
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )

    results = [
        table(
            spark,
            documents,
            **dict(zip(DOCUMENTS_SCHEMA.names, DOCUMENTS_SCHEMA.types)),
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_and_clean_shuffle(stage(spark, results[-1], str(tmp_path)))
        )
    raw_df, filtered_df, deduped_df, masked_df, mixed_df, packed_df = results

    assert all(
        df.dtypes == raw_df.dtypes
        for df in (filtered_df, deduped_df, masked_df, mixed_df)
    )
    assert [doc_id for (doc_id,) in rows(filtered_df, "doc_id")] == [
        None,
        0,
        *range(40),
        60,
        61,
    ]
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        None,
        *range(40),
        61,
    ]
    assert rows(masked_df, "doc_id", "text", "n_chars")[-1] == (
        61,
        text := f"{generate_text(61, 60)} [EMAIL]",
        len(text),
    )
    assert set(Counter(rows(mixed_df, "doc_id")).values()) == {1, 2}
    assert rows(packed_df.where("start = 0"), "doc_id") == rows(mixed_df, "doc_id")


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(LABELS_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []

"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns. See the operators' docstrings for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruckmart.llm.jaccard_join import drop_near_duplicates
from ruckmart.llm.mixing import mixed_documents
from ruckmart.llm.pii import mask_personal_data
from ruckmart.llm.quality import filter_by_quality, train_quality_model
from ruckmart.llm.queries import read_table, plan_standard_mix, pack_standard_sequences
from ruckmart.llm.steps import materialize_and_clean_shuffle
from ruckmart.runtime import release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty documents and those rejected by the quality rules or a model trained on `labels`."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Identical rows collapse to one."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type label and recompute `n_chars`. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Repeated documents keep their `doc_id`."""
    return mixed_documents(plan_standard_mix(docs, whole_documents=True))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return the packed sequence segments with their ids."""
    return pack_standard_sequences(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs

"""DataFrame transformations shared by multiple operators."""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.llm.batches import use_small_batches
from ruckmart.operators.joins import lookup
from ruckmart.runtime import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum shard count for `RangeShards`, and the number of keys it samples per shard to balance shard sizes.
MAX_SHARDS = 100_000
_SAMPLES_PER_SHARD = 16
# Size, in 64-bit words, of the Bloom filter that `split_by_bloom_filter` broadcasts.
_BLOOM_FILTER_WORDS = 1 << 18


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder and immediately delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def document_key() -> list[Column]:
    """Return the `doc` and `version` columns, which identify and order documents despite null or duplicate ids.

    `doc` is the `doc_id`; documents with a null id sort last. Different texts with the same id are separate
    versions, ordered by hash. Rows with the same id and text count as one document.
    """
    version = F.xxhash64("text", F.col("text").isNull())
    fallback_id = F.lit(2**63 - 1) - F.shiftrightunsigned(version, 8)
    return [
        F.coalesce(F.col("doc_id").cast("long"), fallback_id).alias("doc"),
        version.alias("version"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the `document_key` with fixed types, and enable small batches on the session."""
    use_small_batches(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *document_key()
    )


def find_shared_features(features: DataFrame, group_col: str) -> DataFrame:
    """For each `group_col` value, collect into `shared` its features that occur in multiple rows, with their counts.

    Counts are partially aggregated before the shuffle, and Spark splits skewed join partitions for hot features.
    """
    counts = features.groupBy("feature").count().where(F.col("count") > 1)
    shared_features = lookup(features, counts, ["feature"], "inner")
    return shared_features.groupBy(group_col).agg(
        F.collect_set(F.struct("feature", "count")).alias("shared")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `keys_df` and rows whose key definitely is not.

    The Bloom filter has a fixed size. Tens of millions of keys saturate it, making every row a possible match.
    """
    slot = F.pmod(F.xxhash64(key_col), F.lit(64 * _BLOOM_FILTER_WORDS))
    word_idx = F.shiftright(slot, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    bloom_df = keys_df.groupBy(word_idx.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    is_set = (word_idx == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) != 0
    )
    return df.join(F.broadcast(bloom_df), is_set, "left_semi"), df.join(
        F.broadcast(bloom_df), is_set, "left_anti"
    )


class RangeShards:
    """Range partitioner that targets `shard_weight` per shard, or more if needed to stay within `MAX_SHARDS`.

    `keys_df` has a `weight` column; its other columns form the sort key and must not be null. Boundaries are sampled
    by key hash, so unlike those of `repartitionByRange` they are deterministic across runs and clusters.
    """

    def __init__(self, keys_df: DataFrame, shard_weight: int) -> None:
        key_cols = [name for name in keys_df.columns if name != "weight"]
        total_weight = keys_df.agg(F.sum("weight")).first()[0] or 0
        sample_interval = (
            max(shard_weight, total_weight / MAX_SHARDS) / _SAMPLES_PER_SHARD
        )
        uniform_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2**53
        samples = keys_df.where(
            uniform_hash * sample_interval < F.col("weight")
        ).groupBy(*key_cols)
        boundaries, current_weight = [], 0.0
        for *key, weight in sorted(
            samples.agg(F.sum(F.greatest("weight", F.lit(sample_interval)))).collect()
        ):
            if current_weight >= sample_interval * _SAMPLES_PER_SHARD:
                boundaries.append(tuple(key))
                current_weight = 0.0
            current_weight += weight
        self.count = len(boundaries) + 1
        self._boundaries = keys_df.sparkSession.sparkContext.broadcast(boundaries)

    def of_keys(self, *key_arrays: pa.Array) -> pa.Array:
        """Return the shard id of each key. For use inside a task."""
        boundaries = self._boundaries.value
        rows = zip(*(column.to_pylist() for column in key_arrays))
        return pa.array([bisect_right(boundaries, row) for row in rows], pa.int32())

    def column(self, *key_cols: str) -> Column:
        """Return a column with the shard id of each row."""

        def shard(*key_arrays: pa.Array) -> pa.Array:
            return self.of_keys(*key_arrays)

        return F.arrow_udf(shard, "int")(*key_cols)

"""Lookback and run detection over ordered groups that may be too large for one task.

A window partitioned by key alone puts a whole group in one task. These operators split each group into *chunks*,
defined by a non-null expression that is non-decreasing in sort order, such as the date. A first window runs within
each chunk. A second brings together only the few rows at chunk boundaries, leaving the rest partitioned by chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.runtime import materialize

# A fixed-size chunk has 1,024 rows.
_CHUNK_BITS = 10


def with_range_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split the sorted rows into fixed-size chunks, identified by `stretch`. Materialized to keep the IDs stable.

    Use this when any natural chunk expression gives chunks that are huge, or so small that most rows are boundaries.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        sorted_df.withColumn(
            "stretch", F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS)
        )
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk_id: Column,
    carried: Sequence[str],
    depth: int,
) -> DataFrame:
    """Add `previous`: an array of the `carried` columns from up to `depth` preceding rows, oldest first.

    `order_by` must be unique within a group.
    """

    def collect_preceding(window: Window) -> Column:
        return F.collect_list(F.struct(*carried)).over(window.rowsBetween(-depth, -1))

    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    chunked_df = df.withColumn("_stretch", chunk_id).withColumns(
        {
            "previous": collect_preceding(chunk_window),
            "_near_end": F.lead("_stretch", depth).over(chunk_window).isNull(),
        }
    )
    near_start = F.size("previous") < depth
    chunked_df = chunked_df.withColumn(
        "_stretch", F.when(~near_start & ~F.col("_near_end"), F.col("_stretch"))
    )
    full_lookback = F.when(near_start, collect_preceding(chunk_window)).otherwise(
        F.col("previous")
    )
    return chunked_df.withColumn("previous", full_lookback).drop(
        "_stretch", "_near_end"
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_col: str, can_merge: Column
) -> DataFrame:
    """Merge each run into the preceding one where `can_merge` is true and both have the same value."""
    window = Window.partitionBy(*keys).orderBy("start")
    continues_run = can_merge & (F.col(value_col) == F.lag(value_col).over(window))
    return (
        runs.withColumn("_opens", F.when(continues_run, 0).otherwise(1))
        .withColumn(
            "_run",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_run", value_col)
        .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        .drop("_run")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    chunk_id: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `value_col` (gaps and islands).

    The result has `keys`, `value_col`, `length`, and `start`, a struct of the first row's `order_by` columns. Omit
    `chunk_id` only when group size is already bounded, for example by having one row per day.
    """
    unit_runs = df.withColumns({"start": F.struct(*order_by), "length": F.lit(1)})
    if chunk_id is None:
        return _merge_adjacent_runs(unit_runs, keys, value_col, F.lit(True))

    chunk_keys = [*keys, "_stretch"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("start")
    runs = _merge_adjacent_runs(
        unit_runs.withColumn("_stretch", chunk_id), chunk_keys, value_col, F.lit(True)
    ).withColumns(
        {
            "_first": F.lag("length").over(chunk_window).isNull(),
            "_last": F.lead("length").over(chunk_window).isNull(),
        }
    )
    runs = runs.withColumn(
        "_stretch", F.when(~F.col("_first") & ~F.col("_last"), F.col("_stretch"))
    )
    return _merge_adjacent_runs(runs, chunk_keys, value_col, F.col("_first")).drop(
        "_stretch"
    )

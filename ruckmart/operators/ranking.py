"""Top-k selection and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.operators.joins import lookup

# Resolution of the log-scale bucketing in `add_rank_counts`: the number of bands per factor of e.
_BANDS_PER_E_FOLD = 64


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles only `k` rows per task.
    """
    rank = (F.rank() if with_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return (
        df.withColumn("place", rank)
        .where(F.col("place") <= k)
        .withColumn("place", F.col("place").cast("long"))
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1).drop("place")


def add_rank_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add `ahead`, the number of rows in the same group that sort strictly lower, and `group_size`.

    `order_by` holds non-null numeric expressions, sorted ascending. `ahead + 1` equals SQL's `rank()`, but no task
    processes a whole group: ties are aggregated first, distinct values are ranked within narrow bands of the leading
    sort key, and only band totals are combined per group. `df` is read more than once and should be materialized.
    """
    sort_cols = {f"_value_{index}": expr for index, expr in enumerate(order_by)}
    df = df.withColumns(sort_cols)
    leading_key = F.col("_value_0").cast("double")
    band = F.signum(leading_key) * F.rint(
        F.log1p(F.abs(leading_key)) * _BANDS_PER_E_FOLD
    )
    counts = (
        df.groupBy(*keys, *sort_cols)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", band)
    )

    def count_preceding(window: Window) -> Column:
        return F.sum("_rows").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("_rows")

    group_window = Window.partitionBy(*keys)
    band_offsets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *keys,
            "_band",
            count_preceding(group_window.orderBy("_band")).alias("_before_band"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    local_ranks = counts.withColumn(
        "_in_band",
        count_preceding(Window.partitionBy(*keys, "_band").orderBy(*sort_cols)),
    )
    ranks = lookup(
        local_ranks, band_offsets, [*keys, "_band"], "inner", nulls_match=True
    ).select(
        *keys,
        *sort_cols,
        (F.col("_before_band") + F.col("_in_band")).alias("ahead"),
        "group_size",
    )
    return lookup(df, ranks, [*keys, *sort_cols], "inner", nulls_match=True).drop(
        *sort_cols
    )

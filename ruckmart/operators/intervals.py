"""Date spines and intervals. Intervals are exploded to one row per day, turning range joins into equi-joins."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruckmart.operators.joins import lookup
from ruckmart.operators.rows import filter_not_null


def date_spine(spark: SparkSession, start: date, end: date, date_col: str) -> DataFrame:
    """Return one row per day from `start` to `end`, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(date_col)
    )


def expand_intervals(
    intervals: DataFrame, start: Column, end: Column, date_col: str
) -> DataFrame:
    """Explode each inclusive interval to one row per day, dropping intervals with null or reversed bounds."""
    return intervals.withColumn(
        date_col, F.explode(F.when(start <= end, F.sequence(start, end)))
    )


def tag_dates(
    start: date,
    end: date,
    date_col: str,
    intervals: DataFrame,
    bound_cols: tuple[str, str],
) -> DataFrame:
    """Left join each day from `start` to `end` to the intervals containing it. Unmatched days get one row of nulls."""
    from_col, to_col = bound_cols
    days = expand_intervals(
        filter_not_null(intervals, from_col, to_col),
        F.greatest(from_col, F.lit(start)),
        F.least(to_col, F.lit(end)),
        date_col,
    )
    return lookup(
        date_spine(intervals.sparkSession, start, end, date_col),
        days.drop(from_col, to_col),
        [date_col],
    )

"""Row-level cleaning and reshaping."""

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ruckmart.config import Correction
from ruckmart.functions.dates import timestamp_literal
from ruckmart.functions.keys import fingerprint
from ruckmart.runtime import use_small_splits


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. Both mean missing in the source, but Spark sorts NaN highest."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def in_date_window(column: str, start: date, end: date) -> Column:
    """Return whether a timestamp is between midnight on `start` and midnight on `end`, inclusive."""
    return F.col(column).between(timestamp_literal(start), timestamp_literal(end))


def _matches_all(conditions: Mapping[str, str]) -> Column:
    return reduce(
        operator.and_, (F.col(name) == value for name, value in conditions.items())
    )


def correct_values(
    df: DataFrame, column: str, corrections: Sequence[Correction]
) -> DataFrame:
    """Overwrite `column` with the first correction whose conditions all match. Nulls never match."""
    replacements = [
        F.when(_matches_all(correction.where), correction.value)
        for correction in corrections
    ]
    return df.withColumn(column, F.coalesce(*replacements, column))


def exclude_rows(df: DataFrame, exclusions: Sequence[Mapping[str, str]]) -> DataFrame:
    """Drop rows that match any exclusion rule. Rows that differ from a rule only by nulls are also dropped."""
    return reduce(
        DataFrame.where, (~_matches_all(conditions) for conditions in exclusions), df
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows like `distinct`, avoiding skew when a stream contains many copies of one row.

    In batch mode Spark also deduplicates before the shuffle, but in streaming it would send every copy to one task.
    """
    if not df.isStreaming:
        use_small_splits(df.sparkSession)
        return df.distinct()

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def select_with_fingerprint(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a fingerprint of all other columns, so that distinct rows remain distinct."""
    other_fields = [field for field in df.schema if field.name not in columns]
    fingerprint_cols = fingerprint(other_fields) if other_fields else {}
    return df.withColumns(fingerprint_cols).select(*columns, *fingerprint_cols)


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on all columns, then select `columns`.

    The other columns are shuffled only as a fingerprint, which makes the shuffle several times smaller for a wide
    table. Also supports streaming DataFrames.
    """
    return drop_duplicate_rows(select_with_fingerprint(df, *columns)).select(*columns)


def melt(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Unpivot `measures` into rows of `keys`, `measure` and `value`, dropping null values."""
    return df.unpivot(list(keys), list(measures), "measure", "value").where(
        F.col("value").isNotNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from hard-coded rows, such as a list of names. Reading it needs no Python worker."""
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for a scan: one per input partition, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    tasks = estimate_task_count(df)
    return df if df.rdd.getNumPartitions() == tasks else df.repartition(tasks)

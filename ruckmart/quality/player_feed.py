"""Row-level validation and column profiling for the raw player feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ruckmart.functions.dates import date_from_key
from ruckmart.functions.numbers import sum_or_zero
from ruckmart.operators.joins import anti_join, flag_matching
from ruckmart.operators.rows import literal_table, nan_to_null, union_by_name
from ruckmart.runtime import materialize
from ruckmart.sources.warehouse import Warehouse

# Columns are profiled in batches of this size. Each batch scans only its own columns, so batching adds no extra I/O.
_COLUMNS_PER_SCAN = 12


def with_rejection_reasons(
    player_stats: DataFrame, registry: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add `reasons`, a comma-separated list of the validation rules that a row fails. It is empty for valid rows."""
    flagged = flag_matching(player_stats, positions, ["position"], "_position_listed")
    # The registry grows with the data, so join to the small set of unregistered ids to avoid shuffling the wide rows.
    unregistered = materialize(
        anti_join(player_stats.select("match_id").distinct(), registry, ["match_id"])
    )
    flagged = flag_matching(flagged, unregistered, ["match_id"], "_match_unknown")
    rules = {
        "bad_date": date_from_key(F.col("game_date")).isNull(),
        "no_name": F.col("name").isNull(),
        "no_team": F.col("team_id").isNull(),
        "unknown_match": F.col("_match_unknown"),
        "unknown_position": F.col("position").isNotNull() & ~F.col("_position_listed"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violation, name) for name, is_violation in rules.items())
    )
    return flagged.withColumn("reasons", reasons).drop(
        "_position_listed", "_match_unknown"
    )


def quarantine(flagged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split the output of `with_rejection_reasons` into `player_stats_clean` and `player_stats_quarantine`.

    Overwrite both tables and return the quarantined rows.
    """
    is_clean = F.col("reasons") == ""
    tables = {
        "player_stats_clean": flagged.where(is_clean).drop("reasons"),
        "player_stats_quarantine": flagged.where(~is_clean),
    }
    return warehouse.replace_all(tables)["player_stats_quarantine"]


def _profile_column_batch(
    df: DataFrame, columns: list[str], is_string: bool
) -> DataFrame:
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count"))
    return value_counts.groupBy("column_name").agg(
        (F.sum("count") - sum_or_zero(non_null_count)).alias("missing"),
        sum_or_zero(non_null_count).alias("present"),
        F.count("value").alias("distinct_values"),
        F.zeroifnull(F.max(non_null_count)).alias("top_count"),
        (F.max(F.length("value")) if is_string else F.lit(None))
        .cast("long")
        .alias("max_length"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, non-null and exact distinct counts, top value frequency and maximum string length."""
    df = nan_to_null(df)
    profiles = []
    for data_type in dict.fromkeys(field.dataType for field in df.schema):
        columns = [field.name for field in df.schema if field.dataType == data_type]
        for start in range(0, len(columns), _COLUMNS_PER_SCAN):
            profiles.append(
                _profile_column_batch(
                    df,
                    columns[start : start + _COLUMNS_PER_SCAN],
                    data_type == StringType(),
                )
            )
    column_names_df = literal_table(
        df.sparkSession, [{"column_name": name} for name in df.columns]
    )
    profile_df = column_names_df.join(union_by_name(profiles), "column_name", "left")
    return profile_df.fillna(0, ["missing", "present", "distinct_values", "top_count"])

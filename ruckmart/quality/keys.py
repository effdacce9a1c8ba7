"""Find the duplicate and orphan keys that fail uniqueness and referential integrity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.keys import fingerprint
from ruckmart.operators.joins import anti_join
from ruckmart.operators.rows import filter_not_null, union_by_name
from ruckmart.plans.models import Models

UNIQUE_KEYS = {
    "stg_player_stats": ("match_id", "player_id"),
    "stg_team_stats": ("match_id", "team_id"),
    "dim_date": ("date_id",),
    "dim_team": ("team_id",),
}

# Each entry is (child relation, child column, parent relation, parent column). Input tables are checked unfiltered,
# so that rows referencing a dropped duplicate or an unstaged match are reported.
FOREIGN_KEYS = (
    ("team_match_stats", "team_id", "ref_team", "team_id"),
    ("fact_team_match", "date_key", "dim_date", "date_id"),
    ("team_stats", "match_id", "kept_matches", "match_id"),
    ("player_stats", "match_id", "kept_matches", "match_id"),
    ("ref_match_home_team_override", "match_id", "kept_matches", "match_id"),
)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count` and its number of distinct rows as `variants`."""
    fingerprint_columns = fingerprint(
        [field for field in df.schema if field.name not in key_columns]
    )
    variants = (
        df.withColumns(fingerprint_columns)
        .groupBy(*key_columns, *fingerprint_columns)
        .count()
    )
    key_counts = variants.groupBy(*key_columns).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    return key_counts.where(F.col("row_count") > 1)


def duplicate_key_violations(models: Models) -> DataFrame:
    """Return the duplicate keys of every relation in `UNIQUE_KEYS`.

    One variant indicates exact duplicates; more than one indicates conflicting rows.
    """
    return union_by_name(
        find_duplicate_keys(models[relation], key_columns).select(
            F.lit(relation).alias("relation"),
            F.col(key_columns[0]).cast("string").alias("key_1"),
            (F.col(key_columns[1]) if len(key_columns) > 1 else F.lit("")).alias(
                "key_2"
            ),
            "row_count",
            "variants",
        )
        for relation, key_columns in UNIQUE_KEYS.items()
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key missing from `parent` as a string `orphan_value`, with its `row_count`."""
    key_counts = (
        filter_not_null(child, column)
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    unmatched = anti_join(key_counts, parent, {column: parent_column})
    return unmatched.select(
        F.col(column).cast("string").alias("orphan_value"), "row_count"
    )


def orphan_key_violations(models: Models) -> DataFrame:
    """Return the orphan keys of every relationship in `FOREIGN_KEYS`."""
    models.compute_once("kept_matches")
    return union_by_name(
        find_orphan_keys(models[child], column, models[parent], parent_column).select(
            F.lit(child).alias("relation"), F.lit(column).alias("column_name"), "*"
        )
        for child, column, parent, parent_column in FOREIGN_KEYS
    )

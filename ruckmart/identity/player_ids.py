"""Detect conflated player ids, misattributed rows and duplicate ids for the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.keys import has_multiple_values
from ruckmart.functions.text import normalize_name, normalize_unicode
from ruckmart.operators.components import cluster_members
from ruckmart.operators.joins import keep_matching, lookup
from ruckmart.operators.ranking import first_per_group
from ruckmart.operators.rows import filter_not_null
from ruckmart.plans.staging import filter_known_players, with_match_day
from ruckmart.runtime import materialize

APPEARANCE_KEY = ("match_id", "team_id", "name")


def find_team_conflict_days(
    df: DataFrame,
    person_keys: Sequence[str] = ("player_id",),
    team_column: str = "team_id",
) -> DataFrame:
    """Find valid `game_date` values on which a person key appears for multiple teams, implying multiple people."""
    days_df = df.groupBy(*person_keys, "game_date").agg(
        has_multiple_values(team_column).alias("clashes")
    )
    return with_match_day(days_df.where("clashes")).select(*person_keys, "game_date")


def conflated_player_ids(player_stats_df: DataFrame) -> DataFrame:
    """Summarize same-day team conflicts per player id. Only the few ids with a conflict are aggregated in detail."""
    appearances_df = filter_not_null(player_stats_df, "team_id").select(
        "player_id", "game_date", "team_id", "name"
    )
    appearances_df = keep_matching(
        appearances_df,
        materialize(find_team_conflict_days(appearances_df)),
        ["player_id"],
    )
    appearances_df = materialize(with_match_day(appearances_df.distinct()))

    day_keys = ["player_id", "match_day"]
    has_conflict = F.col("teams") > 1
    days_df = appearances_df.groupBy(*day_keys).agg(
        F.count_distinct("team_id").alias("teams")
    )
    summary_df = days_df.groupBy("player_id").agg(
        F.count("*").alias("playing_days"),
        F.count_if(has_conflict).alias("clash_days"),
        F.min(F.when(has_conflict, F.col("match_day"))).alias("first_clash"),
        F.max("teams").alias("most_teams"),
    )
    conflicts_df = keep_matching(appearances_df, days_df.where(has_conflict), day_keys)
    return summary_df.join(
        conflicts_df.groupBy("player_id").agg(
            F.count_distinct("name").alias("clash_names")
        ),
        "player_id",
    )


def misfiled_player_rows(player_stats_df: DataFrame) -> DataFrame:
    """Find appearances duplicated under the wrong id. The correct id is the one with that name in the most matches.

    The full input is shuffled only once, to find the few appearances with conflicting ids.
    """
    appearances_df = filter_known_players(
        filter_not_null(player_stats_df, "name", "team_id")
    ).select(*APPEARANCE_KEY, "player_id")
    conflicts_df = (
        appearances_df.groupBy(*APPEARANCE_KEY)
        .agg(has_multiple_values("player_id").alias("contested"))
        .where("contested")
    )
    candidates_df = materialize(
        keep_matching(
            appearances_df, materialize(conflicts_df), APPEARANCE_KEY
        ).distinct()
    )
    match_counts_df = (
        keep_matching(appearances_df, candidates_df, ["player_id", "name"])
        .groupBy("player_id", "name")
        .agg(F.count_distinct("match_id").alias("support"))
    )
    candidates_df = materialize(
        lookup(candidates_df, match_counts_df, ["player_id", "name"], "inner")
    )
    owners_df = first_per_group(
        candidates_df, APPEARANCE_KEY, [F.desc("support"), "player_id"]
    )
    owners_df = owners_df.withColumnsRenamed(
        {"player_id": "owner_id", "support": "owner_support"}
    )
    return (
        lookup(candidates_df, owners_df, APPEARANCE_KEY, "inner")
        .where(F.col("player_id") != F.col("owner_id"))
        .select(*APPEARANCE_KEY, "player_id", "owner_id", "support", "owner_support")
    )


def player_identity_clusters(player_stats_df: DataFrame) -> DataFrame:
    """Cluster player ids into persons, linking ids that each have the same name and team in multiple matches."""
    # Comparing the min and max hash detects multiple matches without a distinct count.
    raw_aliases_df = (
        filter_known_players(player_stats_df)
        .groupBy("player_id", "team_id", "name")
        .agg(
            F.min(F.xxhash64("match_id")).alias("one_match"),
            F.max(F.xxhash64("match_id")).alias("other_match"),
        )
    )
    normalized_name = F.nullif(
        normalize_name(normalize_unicode(F.col("name"), "NFC")), F.lit("")
    )
    aliases_df = materialize(
        raw_aliases_df.withColumn("name", normalized_name)
        .groupBy("player_id", "team_id", "name")
        .agg((F.min("one_match") != F.max("other_match")).alias("is_repeated"))
    )
    player_ids_df = aliases_df.select("player_id").distinct()
    clustered_df = cluster_members(
        player_ids_df, aliases_df.where("is_repeated"), "player_id", ["team_id", "name"]
    )
    cluster_sizes_df = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("cluster_ids")
    )
    return lookup(
        clustered_df, cluster_sizes_df, ["cluster"], "inner"
    ).withColumnRenamed("cluster", "person_id")

"""The player dimension, player club history and player-match fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.functions.dates import date_key
from ruckmart.functions.keys import coalesce_unknown_key, surrogate_key
from ruckmart.operators.joins import lookup, lookup_roles
from ruckmart.operators.ranking import first_per_group, top_k_per_group
from ruckmart.operators.rows import (
    distinct_rows,
    filter_not_null,
    select_with_fingerprint,
)
from ruckmart.operators.sequences import find_runs
from ruckmart.plans.dimensions import positions_by_name
from ruckmart.plans.staging import filter_known_players, with_match_day
from ruckmart.runtime import (
    force_skew_join_optimization,
    use_small_shuffle_reads,
    use_small_splits,
)

VOTE_KEY = ("player_id", "attribute", "value")
POSITION_ROLES = ("primary", "secondary", "tertiary")

PLAYER_FACT_MEASURES = (
    "tries",
    "points",
    "carries",
    "metres_carried",
    "passes",
    "tackles_made",
    "tackles_missed",
    "yellow_cards",
    "red_cards",
)


def count_votes(player_stats: DataFrame) -> DataFrame:
    """Count each player's rows per name, source team and position, and record the latest game date for each.

    Rows with a null position are excluded. Supports streaming DataFrames.
    """
    use_small_splits(player_stats.sparkSession)
    unpivoted = filter_not_null(player_stats, "position").unpivot(
        ["player_id", "game_date"],
        ["name", "team_id", "position"],
        "attribute",
        "value",
    )
    return unpivoted.groupBy(*VOTE_KEY).agg(
        F.count("*").alias("votes"), F.max("game_date").alias("last_game_date")
    )


def _select_top_voted_attributes(votes: DataFrame) -> DataFrame:
    """Return one row per player with the most frequent name and source team, and the top three positions."""
    # Break name and team ties by recency. Position ties are broken alphabetically only.
    recency = F.when(F.col("attribute") != "position", F.col("last_game_date"))
    order = [F.desc("votes"), recency.desc_nulls_last(), F.asc_nulls_last("value")]

    def get_ranked_value(attribute: str, rank: int = 1) -> Column:
        return F.max(
            F.when(
                (F.col("attribute") == attribute) & (F.col("place") == rank),
                F.col("value"),
            )
        )

    return (
        top_k_per_group(votes, ["player_id", "attribute"], order, len(POSITION_ROLES))
        .groupBy("player_id")
        .agg(
            get_ranked_value("name").alias("name"),
            get_ranked_value("team_id").alias("source_team_id"),
            *(
                get_ranked_value("position", rank).alias(role)
                for rank, role in enumerate(POSITION_ROLES, 1)
            ),
        )
    )


def dim_player(votes: DataFrame, positions: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the player dimension from `count_votes` output: one name, one team and three ranked positions per player.

    Unmapped or missing positions default to the Unknown member. An unmapped source team gets a null key.
    """
    team_mapping = teams.groupBy("source_team_id").agg(
        F.min("team_id").alias("team_id")
    )
    roles = {role: f"{role}_position_key" for role in POSITION_ROLES}
    players = lookup_roles(
        _select_top_voted_attributes(votes),
        positions_by_name(positions),
        "position",
        "position_id",
        roles,
    )
    return lookup(players, team_mapping, ["source_team_id"]).select(
        surrogate_key("player_id").alias("player_key"),
        "player_id",
        "name",
        surrogate_key("team_id").alias("team_key"),
        *(coalesce_unknown_key(key).alias(key) for key in roles.values()),
    )


def side_totals(player_stats: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate distinct rows by match and source team: `players_NAME` (sum) and `counted_NAME` (non-null count)."""
    deduplicated = distinct_rows(
        filter_not_null(player_stats, "team_id"), "match_id", "team_id", *measures
    )
    return deduplicated.groupBy("match_id", "team_id").agg(
        *(F.sum(name).alias(f"players_{name}") for name in measures),
        *(F.count(name).alias(f"counted_{name}") for name in measures),
    )


def fact_player_match(
    player_stats: DataFrame, fixtures: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return one row per player, source team and deduplicated match, using the same keys as the team fact.

    Exact duplicates are dropped. Distinct rows at the same grain, such as those of unidentified players, are summed
    and counted in `source_rows`.

    Rows are joined to their matches first so that deduplication and aggregation reuse the join's partitioning.
    Spark only adds shuffles for them if it has to split a skewed partition, each after a partial aggregate.
    """
    force_skew_join_optimization(player_stats.sparkSession)
    use_small_splits(player_stats.sparkSession)
    use_small_shuffle_reads(player_stats.sparkSession)
    grain = ("match_id", "player_id", "team_id")
    stats = select_with_fingerprint(
        filter_not_null(player_stats, "team_id"),
        *grain,
        "position",
        *PLAYER_FACT_MEASURES,
    )
    stats = lookup(
        stats, positions_by_name(positions).drop("position_group"), ["position"]
    )
    matches = fixtures.select(
        "match_id",
        date_key(F.col("date").cast("date")).alias("date_key"),
        "home_team_id",
        "away_team_id",
        surrogate_key("home_slug").alias("home_key"),
        surrogate_key("away_slug").alias("away_key"),
    )
    team_key = F.when(
        F.col("team_id") == F.col("home_team_id"), F.col("home_key")
    ).when(F.col("team_id") == F.col("away_team_id"), F.col("away_key"))
    appearances = (
        stats.join(matches, "match_id")
        .select(*stats.columns, team_key.alias("team_key"), "date_key")
        .distinct()
        .groupBy(*grain, "team_key", "date_key")
        .agg(
            F.min("position_id").alias("position_id"),
            F.count("*").alias("source_rows"),
            *(F.sum(name).alias(name) for name in PLAYER_FACT_MEASURES),
        )
    )
    return appearances.select(
        surrogate_key(*grain).alias("appearance_key"),
        "match_id",
        "player_id",
        F.col("team_id").alias("source_team_id"),
        surrogate_key("player_id").alias("player_key"),
        "team_key",
        "date_key",
        coalesce_unknown_key("position_id").alias("position_key"),
        "source_rows",
        *PLAYER_FACT_MEASURES,
    )


def player_club_spells(player_stats: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous spell of a player at a club.

    The windows process at most one row per player per day, so partition size is bounded by the number of days.
    """
    name_counts = (
        filter_known_players(player_stats)
        .groupBy("player_id", "game_date", "team")
        .count()
    )
    slugs = filter_not_null(name_mapping, "team_id")
    mapped = lookup(
        with_match_day(name_counts), slugs, {"team": "source_team_name"}, "inner"
    )
    votes = mapped.groupBy("player_id", "match_day", "team_id").agg(
        F.sum("count").alias("votes")
    )
    daily_clubs = first_per_group(
        votes, ["player_id", "match_day"], [F.desc("votes"), "team_id"]
    )
    player_window = Window.partitionBy("player_id").orderBy("start")
    return find_runs(daily_clubs, ["player_id"], ["match_day"], "team_id").select(
        "player_id",
        F.row_number().over(player_window).cast("long").alias("spell_no"),
        "team_id",
        F.col("start.match_day").alias("valid_from"),
        F.lead("start.match_day").over(player_window).alias("valid_to"),
        F.col("length").alias("match_days"),
    )

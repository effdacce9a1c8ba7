"""Audit the match coverage of the team and player feeds, and reconcile the two feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.squads import named_players
from ruckmart.operators.joins import anti_join, flag_matching, lookup
from ruckmart.operators.rows import filter_not_null, union_by_name
from ruckmart.plans.players import side_totals
from ruckmart.plans.staging import SIDE_KEY
from ruckmart.runtime import materialize

# Measures that have the same column name in both feeds.
SHARED_MEASURES = ("tries", "carries", "passes", "tackles_made", "yellow_cards")

_SOURCE_SIDE_JOIN_KEYS = {"match_id": "match_id", "source_team_id": "team_id"}


def sides_without_stats(
    records: DataFrame, team_stats: DataFrame, player_stats: DataFrame
) -> DataFrame:
    """Return sides that have no team stats and so cannot earn a try bonus, with a `reason` and `player_rows` count.

    The first applicable reason is used: `no_source_id` (null source team id), `under_twin` (the stats belong to a
    dropped duplicate of the fixture), `no_team_history` (the team has no stats for any match), or `not_recorded`
    (the team has stats, but not for this match).
    """
    records = materialize(
        records.select(
            "match_id", "kept_match_id", "is_kept", "home_team_id", "away_team_id"
        )
    )
    sides = records.where("is_kept").selectExpr(
        "match_id",
        "stack(2, 'home', home_team_id, 'away', away_team_id) AS (side, source_team_id)",
    )
    missing = anti_join(sides, team_stats, _SOURCE_SIDE_JOIN_KEYS)
    duplicates = records.where(~F.col("is_kept")).select("match_id", "kept_match_id")
    orphaned = lookup(team_stats.select(*SIDE_KEY), duplicates, ["match_id"], "inner")
    missing = flag_matching(
        missing,
        orphaned,
        {"match_id": "kept_match_id", "source_team_id": "team_id"},
        "under_twin",
    )
    missing = flag_matching(
        missing, team_stats, {"source_team_id": "team_id"}, "has_history"
    )
    reason = (
        F.when(F.col("source_team_id").isNull(), "no_source_id")
        .when(F.col("under_twin"), "under_twin")
        .when(~F.col("has_history"), "no_team_history")
        .otherwise("not_recorded")
    )
    return lookup(
        missing, player_stats.groupBy(*SIDE_KEY).count(), _SOURCE_SIDE_JOIN_KEYS
    ).select(
        "match_id",
        "side",
        "source_team_id",
        reason.alias("reason"),
        F.zeroifnull("count").alias("player_rows"),
    )


def reconcile_team_player_totals(
    current_team_stats: DataFrame, player_stats: DataFrame
) -> DataFrame:
    """Return each side and measure where the team's value differs from the sum of its players' values."""
    stack_args = ", ".join(
        f"'{name}', {name}, players_{name}, counted_{name}" for name in SHARED_MEASURES
    )
    return (
        current_team_stats.join(
            side_totals(player_stats, SHARED_MEASURES), list(SIDE_KEY)
        )
        .selectExpr(
            *SIDE_KEY,
            f"stack({len(SHARED_MEASURES)}, {stack_args}) AS (measure, team_value, player_value, player_rows)",
        )
        .where(F.col("team_value") != F.col("player_value"))
        .withColumn("difference", F.col("team_value") - F.col("player_value"))
    )


def squad_coverage(current_team_stats: DataFrame, player_stats: DataFrame) -> DataFrame:
    """For each squad, count the members with player stats and the players who have stats but are not in the squad.

    `with_stats` counts members with a row for this match and team. `without_history` counts those with no rows at all.
    """
    # explode_outer emits one row with a null player for an empty squad, so that it is still reported.
    squad_players = filter_not_null(current_team_stats, "players").select(
        *SIDE_KEY, F.explode_outer(named_players(F.col("players"))).alias("player_id")
    )
    squad_players = flag_matching(
        squad_players, player_stats, ["player_id"], "has_history"
    )
    appearances = player_stats.select(
        *SIDE_KEY, "player_id", F.lit(True).alias("is_recorded")
    )
    player_flags = (
        union_by_name([squad_players, appearances])
        .groupBy(*SIDE_KEY, "player_id")
        .agg(
            F.max("has_history").alias("has_history"),
            F.max("is_recorded").alias("is_recorded"),
        )
    )
    is_squad_row = F.col("has_history").isNotNull()
    is_member = is_squad_row & F.col("player_id").isNotNull()
    return (
        player_flags.groupBy(*SIDE_KEY)
        .agg(
            F.max(is_squad_row).alias("has_squad"),
            F.count_if(is_member).alias("squad_size"),
            F.count_if(is_member & F.col("is_recorded")).alias("with_stats"),
            F.count_if(~is_squad_row).alias("not_in_squad"),
            F.count_if(is_member & ~F.col("has_history")).alias("without_history"),
        )
        .where("has_squad")
        .drop("has_squad")
    )

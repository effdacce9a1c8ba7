"""Impute missing team stats. Over half of all sides have no row in the team feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.joins import anti_join, keep_matching, lookup
from ruckmart.operators.ranking import first_per_group
from ruckmart.operators.rows import (
    distinct_rows,
    select_with_fingerprint,
    union_by_name,
)
from ruckmart.plans.staging import SIDE_KEY
from ruckmart.runtime import (
    force_skew_join_optimization,
    materialize,
    use_small_shuffle_reads,
)
from ruckmart.schemas import PLAYER_STATS, TEAM_MEASURES

# Maps each team measure to the player column that is summed to impute it, where one exists.
PLAYER_COLUMNS = {
    name: name for name in TEAM_MEASURES if name in PLAYER_STATS.names
} | {
    "conversions": "conversion_goals",
    "drop_goals": "drop_goals_converted",
}


def _aggregate_player_stats(player_stats: DataFrame, sides: DataFrame) -> DataFrame:
    """Count and sum the distinct player rows for each of the `sides` that has player data.

    Columns are pruned first, and the join is normally the only shuffle. If Spark has to split a skewed partition,
    it adds shuffles for deduplication and aggregation, each after a partial aggregate.
    """
    force_skew_join_optimization(player_stats.sparkSession)
    use_small_shuffle_reads(player_stats.sparkSession)
    projected = select_with_fingerprint(
        player_stats, *SIDE_KEY, *PLAYER_COLUMNS.values()
    )
    filtered = keep_matching(projected, sides, SIDE_KEY, for_grouping=True)
    return (
        distinct_rows(filtered, *projected.columns)
        .groupBy(*SIDE_KEY)
        .agg(
            F.count("*").alias("player_rows"),
            *(F.sum(source).alias(name) for name, source in PLAYER_COLUMNS.items()),
        )
    )


def complete_team_stats(
    records: DataFrame, current_stats: DataFrame, player_stats: DataFrame
) -> DataFrame:
    """Return both sides of each deduplicated match in `records`, with their measures and the measures' `origin`.

    Sources in priority order are the side's team row (`own`), the team row of the dropped duplicate with the lowest
    id (`twin`), and the summed distinct player rows of the first of those records that has any (`players`). Missing
    players are not imputed, so these sums tend to undercount. If no source is available, the origin is `none`.
    """
    team_columns = ("home_team_id", "away_team_id", "home_slug", "away_slug")
    records = materialize(
        records.select("match_id", "kept_match_id", "is_kept", *team_columns)
    )
    sides = records.where("is_kept").selectExpr(
        "match_id",
        "stack(2, 'home', home_team_id, home_slug, 'away', away_team_id, away_slug)"
        " AS (side, source_team_id, team_id)",
    )
    id_mapping = records.select("match_id", "kept_match_id", "is_kept")
    team_stats = lookup(
        current_stats.select(*SIDE_KEY, *TEAM_MEASURES),
        id_mapping,
        ["match_id"],
        "inner",
    )

    # The player feed is by far the largest, so only deduplicate and aggregate it for sides without a team row.
    join_keys = {"match_id": "kept_match_id", "source_team_id": "team_id"}
    missing = anti_join(sides, team_stats, join_keys)
    missing = missing.select(
        F.col("match_id").alias("kept_match_id"),
        F.col("source_team_id").alias("team_id"),
    )
    player_totals = _aggregate_player_stats(
        player_stats, lookup(id_mapping, missing, ["kept_match_id"], "inner")
    )

    candidates = union_by_name(
        [team_stats, lookup(player_totals, id_mapping, ["match_id"], "inner")]
    )
    from_players = F.col("player_rows").isNotNull()
    selected = first_per_group(
        candidates,
        ["kept_match_id", "team_id"],
        [from_players, F.desc("is_kept"), "match_id"],
    )
    origin = (
        F.when(from_players, "players")
        .when(F.col("is_kept"), "own")
        .when(~F.col("is_kept"), "twin")
    )
    return lookup(
        sides, selected.withColumnRenamed("match_id", "from_match_id"), join_keys
    ).select(
        *sides.columns,
        origin.otherwise("none").alias("origin"),
        "from_match_id",
        F.zeroifnull("player_rows").alias("player_rows"),
        *TEAM_MEASURES,
    )

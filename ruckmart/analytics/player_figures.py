"""Player totals, rankings and workload. Each job aggregates before ranking or applying time windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.config import ALL_VALUES, UNKNOWN_COMPETITION
from ruckmart.functions.dates import season_of
from ruckmart.functions.numbers import pooled_ratio
from ruckmart.operators.joins import lookup
from ruckmart.operators.ranking import add_rank_counts, top_k_per_group
from ruckmart.operators.rows import distinct_rows, filter_not_null, melt
from ruckmart.plans.dimensions import positions_by_name
from ruckmart.plans.staging import filter_known_players, with_match_day
from ruckmart.runtime import materialize

SEASON_MEASURES = (
    "tries",
    "points",
    "carries",
    "metres_carried",
    "tackles_made",
    "yellow_cards",
    "red_cards",
)
LEADERBOARD_MEASURES = ("points", "tries", "tackles_made", "defenders_beaten")
PERCENTILE_MEASURES = (
    "carries",
    "passes",
    "defenders_beaten",
    "tackles_made",
    "turnovers_won",
)
BENCHMARK_MEASURES = (
    "carries",
    "metres_carried",
    "passes",
    "tackles_made",
    "carries_per_minute",
)
BENCHMARK_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Minimum observations of a measure required to rank a player on it.
MIN_OBSERVATIONS = 5


def _with_season(player_stats: DataFrame) -> DataFrame:
    return with_match_day(player_stats).withColumn(
        "season", season_of(F.col("match_day"))
    )


def player_season_totals(player_stats: DataFrame) -> DataFrame:
    """Aggregate attack, defence and discipline statistics by player and season."""
    deduped = distinct_rows(
        player_stats,
        "player_id",
        "match_id",
        "game_date",
        "tackles_missed",
        *SEASON_MEASURES,
    )
    tackles_made = F.col("tackles_made")
    tackles_missed = F.col("tackles_missed")
    return (
        _with_season(deduped)
        .groupBy("player_id", "season")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            *(F.sum(name).alias(name) for name in SEASON_MEASURES),
            pooled_ratio(tackles_made, tackles_made + tackles_missed).alias(
                "tackle_success"
            ),
            pooled_ratio(F.col("metres_carried"), F.col("carries")).alias(
                "metres_per_carry"
            ),
        )
    )


def player_leaderboards(player_stats: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top `top_k` players per competition, season and leaderboard measure, including ties."""
    group_cols = ("competition_id", "season")
    eligible = filter_known_players(filter_not_null(player_stats, "competition_id"))
    deduped = distinct_rows(
        eligible,
        "competition_id",
        "player_id",
        "match_id",
        "game_date",
        *LEADERBOARD_MEASURES,
    )
    totals = (
        _with_season(deduped)
        .groupBy(*group_cols, "player_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            *(F.sum(name).alias(name) for name in LEADERBOARD_MEASURES),
        )
    )
    candidates = melt(
        totals, [*group_cols, "player_id", "matches"], LEADERBOARD_MEASURES
    ).where(F.col("value") > 0)
    leaders = top_k_per_group(
        candidates, [*group_cols, "measure"], [F.desc("value")], top_k, with_ties=True
    )
    return leaders.select(
        *group_cols,
        "measure",
        "player_id",
        F.col("value").alias("total"),
        "place",
        "matches",
    )


def player_percentiles(player_stats: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each eligible player's mean per measure and its exact percentile within their position group.

    Players are grouped by their most frequent position. `percentile` is the percentage of `peers`, including the
    player, whose mean is less than or equal to the player's.
    """
    agg_cols = [
        f"{prefix}_{name}"
        for name in PERCENTILE_MEASURES
        for prefix in ("count", "sum")
    ]
    position_totals = (
        distinct_rows(
            filter_known_players(player_stats),
            "player_id",
            "position",
            *PERCENTILE_MEASURES,
        )
        .groupBy("player_id", "position")
        .agg(
            F.count("position").alias("votes"),
            *(F.count(name).alias(f"count_{name}") for name in PERCENTILE_MEASURES),
            *(F.sum(name).alias(f"sum_{name}") for name in PERCENTILE_MEASURES),
        )
    )
    career_totals = position_totals.groupBy("player_id").agg(
        F.min_by("position", F.struct(-F.col("votes"), "position")).alias("position"),
        *(F.sum(name).alias(name) for name in agg_cols),
    )
    position_groups = filter_not_null(positions_by_name(positions), "position_group")
    stack_args = ", ".join(
        f"'{name}', count_{name}, sum_{name}" for name in PERCENTILE_MEASURES
    )
    means = (
        lookup(career_totals, position_groups, ["position"], "inner")
        .selectExpr(
            "*",
            f"stack({len(PERCENTILE_MEASURES)}, {stack_args}) AS (measure, observations, total)",
        )
        .where(F.col("observations") >= MIN_OBSERVATIONS)
        .selectExpr(
            "player_id",
            "measure",
            "position_group",
            "observations",
            "total / observations AS mean_value",
        )
    )
    ranked = add_rank_counts(
        materialize(means), ["position_group", "measure"], [-F.col("mean_value")]
    )
    peer_count = F.col("group_size")
    return ranked.select(
        *means.columns,
        peer_count.alias("peers"),
        (100.0 * (peer_count - F.col("ahead")) / peer_count).alias("percentile"),
    )


def player_workload(player_stats: DataFrame) -> DataFrame:
    """Compute each player's contacts (carries plus tackles) per match day and over a rolling 28-day window.

    Rows are pre-aggregated by player and day, so window partition size is bounded by the number of calendar days.
    """
    deduped = distinct_rows(
        player_stats, "player_id", "game_date", "carries", "tackles_made"
    )
    daily_contacts = deduped.groupBy("player_id", "game_date").agg(
        F.sum(F.zeroifnull("carries") + F.zeroifnull("tackles_made")).alias("contacts")
    )
    player_window = Window.partitionBy("player_id").orderBy("day_number")
    window_28d = player_window.rangeBetween(-27, 0)
    return (
        with_match_day(daily_contacts)
        .withColumn("day_number", F.unix_date("match_day").cast("long"))
        .select(
            "player_id",
            "match_day",
            "contacts",
            F.sum("contacts").over(window_28d).alias("contacts_28d"),
            F.count("*").over(window_28d).alias("days_played_28d"),
            (F.col("day_number") - F.lag("day_number").over(player_window)).alias(
                "rest_days"
            ),
        )
    )


def approx_distinct_players(
    player_stats: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct player counts by competition, by season and overall.

    Each row is added to one HyperLogLog sketch, and sketches are merged for the totals. An `lg_config_k` of 14 gives
    a standard error of 0.8%.
    """
    sketches = (
        _with_season(player_stats)
        .groupBy(
            F.coalesce("competition_id", F.lit(UNKNOWN_COMPETITION)).alias(
                "competition_id"
            ),
            F.col("season").cast("string").alias("season"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("player_id"), lg_config_k).alias("sketch"),
        )
    )
    totals = sketches.cube("competition_id", "season").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )
    return totals.fillna(ALL_VALUES, ["competition_id", "season"])


def approx_position_benchmarks(
    player_stats: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the per-match p50, p90 and p99 of each measure by position, within relative error `rank_error`."""
    quantiles = F.percentile_approx(
        "value", list(BENCHMARK_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        melt(
            filter_not_null(player_stats, "position"), ["position"], BENCHMARK_MEASURES
        )
        .groupBy("position", "measure")
        .agg(
            F.count("*").alias("observations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(BENCHMARK_QUANTILES)
            ),
        )
    )

"""Chronological analysis of club results: form, streaks, rest and travel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.numbers import great_circle_km
from ruckmart.operators.joins import lookup, lookup_roles
from ruckmart.operators.sequences import find_runs, with_previous
from ruckmart.plans.dimensions import primary_grounds

MATCH_ORDER_COLUMNS = ("match_day", "match_id")


def match_time_bucket(time_col: str) -> Column:
    """Return a bucket key that splits matches, ordered by `time_col` and id, into task-sized chunks under key skew."""
    return F.struct(time_col, F.ascii("match_id"))


def _with_previous_matches(
    results: DataFrame, lag_cols: Sequence[str], num_matches: int
) -> DataFrame:
    return with_previous(
        results,
        ["team_id"],
        MATCH_ORDER_COLUMNS,
        match_time_bucket("match_day"),
        lag_cols,
        num_matches,
    )


def team_form(results: DataFrame, num_matches: int = 5) -> DataFrame:
    """Compute each club's pre-match form from its previous `num_matches` matches.

    `form` is a string such as `WWLDW`, oldest first, spanning competitions and seasons. The current match is excluded.
    """

    def sum_previous(field: str, data_type: str) -> Column:
        return F.aggregate(
            f"previous.{field}",
            F.lit(0).cast(data_type),
            lambda acc, value: acc + value,
        )

    return _with_previous_matches(
        results, ["result", "total_points", "team_score", "opponent_score"], num_matches
    ).select(
        "match_id",
        "team_id",
        F.size("previous").cast("long").alias("recent_matches"),
        F.array_join("previous.result", "").alias("form"),
        sum_previous("total_points", "long").alias("recent_points"),
        F.try_divide(sum_previous("team_score", "double"), F.size("previous")).alias(
            "mean_scored"
        ),
        F.try_divide(
            sum_previous("opponent_score", "double"), F.size("previous")
        ).alias("mean_conceded"),
    )


def result_streaks(results: DataFrame) -> DataFrame:
    """Compute each club's longest winning, unbeaten and losing streaks, and its current streak."""
    # Emit two rows per match: one with the exact result, and one with U (unbeaten) or B (beaten).
    outcomes = results.selectExpr(
        "team_id",
        *MATCH_ORDER_COLUMNS,
        "stack(2, true, result, false, if(result = 'L', 'B', 'U')) AS (exact, outcome)",
    )
    streaks = find_runs(
        outcomes,
        ["team_id", "exact"],
        MATCH_ORDER_COLUMNS,
        "outcome",
        match_time_bucket("match_day"),
    )

    def max_streak_length(outcome: str) -> Column:
        return F.zeroifnull(F.max(F.when(F.col("outcome") == outcome, F.col("length"))))

    win_streak_sort_key = F.when(
        F.col("outcome") == "W", F.struct(-F.col("length"), "start")
    )
    streak_start = F.when(F.col("exact"), F.col("start"))
    return streaks.groupBy("team_id").agg(
        max_streak_length("W").alias("longest_winning"),
        F.min_by("start.match_day", win_streak_sort_key).alias("winning_from"),
        max_streak_length("U").alias("longest_unbeaten"),
        max_streak_length("L").alias("longest_losing"),
        F.max_by("outcome", streak_start).alias("current_result"),
        F.max_by("length", streak_start).alias("current_length"),
    )


def travel_and_rest(
    results: DataFrame, teams: DataFrame, stadiums: DataFrame
) -> DataFrame:
    """Return each side's result, rest days and travel distance from its home ground to the host's.

    `travel_km` is 0 at home, and null if neither club was at home or a ground's coordinates are unknown.
    """
    ground_coordinates = (
        primary_grounds(stadiums)
        .groupBy("team_name")
        .agg(F.min_by(F.struct("latitude", "longitude"), "stadium_id").alias("ground"))
    )
    grounds = lookup(
        teams.select("team_id", "team_name"), ground_coordinates, ["team_name"], "inner"
    )
    roles = {"team_id": "own_ground", "opponent_id": "host_ground"}
    sides = lookup_roles(
        _with_previous_matches(results, ["match_day"], 1),
        grounds,
        "team_id",
        "ground",
        roles,
    )
    distance_km = great_circle_km(F.col("own_ground"), F.col("host_ground"))
    return sides.select(
        "match_id",
        "team_id",
        "result",
        F.datediff("match_day", F.get("previous.match_day", 0))
        .cast("long")
        .alias("rest_days"),
        F.when(F.col("is_home"), 0.0)
        .when(F.col("opponent_at_home"), distance_km)
        .alias("travel_km"),
    )

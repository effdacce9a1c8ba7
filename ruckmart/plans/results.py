"""Corrected scores, league points, and the tables that publish them.

All are projections of the `score_sides` DataFrame, so the fact table needs no joins to its intermediate models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.config import UNKNOWN_COMPETITION, ScoringRules
from ruckmart.functions import scoring
from ruckmart.functions.dates import season_of
from ruckmart.functions.keys import surrogate_key
from ruckmart.functions.numbers import is_finite
from ruckmart.operators.rows import filter_not_null
from ruckmart.plans.fixtures import get_measure_columns, side_context_columns

CLUB_RESULT_COLUMNS = (
    "match_id",
    "team_id",
    "opponent_id",
    "match_day",
    "season",
    "competition_id",
    "is_home",
    "team_score",
    "opponent_score",
    "result",
    "bonus_points",
    "total_points",
)

_CORRECTED_SCORES = ("team_score", "opponent_score", "is_score_swapped")


def has_valid_opponent() -> Column:
    """Return whether the team and opponent are known, distinct clubs. Only these matches are scored."""
    return F.col("team_id") != F.col("opponent_id")


def finite_margin() -> Column:
    """Return the team's score minus the opponent's, or null if the difference is not finite."""
    margin = F.col("team_score") - F.col("opponent_score")
    return F.when(is_finite(margin), margin)


def with_opponent_columns(sides: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `opponent_NAME` for each column. A match has exactly two rows, so the adjacent row is the opponent."""
    window = Window.partitionBy("match_id").orderBy("side")
    return sides.withColumns(
        {
            f"opponent_{name}": F.coalesce(
                F.lag(name).over(window), F.lead(name).over(window)
            )
            for name in columns
        }
    )


def correct_swapped_scores(sides: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add `team_score` and `opponent_score` from the reported scores, correcting swaps detected from the stats."""
    with_opponent = with_opponent_columns(
        sides.withColumn("derived_score", scoring.derive_score(rules)),
        ["reported_score", "derived_score"],
    )
    is_swapped = scoring.detect_score_swap(
        ("reported_score", "opponent_reported_score"),
        ("derived_score", "opponent_derived_score"),
        rules,
    )
    team_reported = F.col("reported_score")
    opponent_reported = F.col("opponent_reported_score")
    return with_opponent.withColumn("is_score_swapped", is_swapped).withColumns(
        {
            "team_score": F.when(
                F.col("is_score_swapped"), opponent_reported
            ).otherwise(team_reported),
            "opponent_score": F.when(
                F.col("is_score_swapped"), team_reported
            ).otherwise(opponent_reported),
        }
    )


def score_sides(sides: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add corrected scores and league points. `sides` must include the measure columns."""
    team_score = F.col("team_score")
    opponent_score = F.col("opponent_score")
    points = {
        "match_points": scoring.match_points(team_score, opponent_score, rules),
        "losing_bonus_point": scoring.losing_bonus(team_score, opponent_score, rules),
        "try_bonus_point": scoring.try_bonus(
            F.col("tries"), F.col("penalty_tries"), rules
        ),
    }
    return (
        correct_swapped_scores(sides, rules)
        .withColumns(points)
        .withColumn("total_points", scoring.total_points())
    )


def team_match_scores(scored: DataFrame) -> DataFrame:
    """Return reported, derived and corrected scores per team per match."""
    return scored.where(has_valid_opponent()).select(
        "match_id", "team_id", "reported_score", "derived_score", *_CORRECTED_SCORES
    )


def team_match_points(scored: DataFrame) -> DataFrame:
    """Return league points per team per match."""
    return scored.where(has_valid_opponent()).select(
        "match_id",
        "team_id",
        "match_points",
        "try_bonus_point",
        "losing_bonus_point",
        "total_points",
    )


def fact_team_match(scored: DataFrame) -> DataFrame:
    """Build the main fact table. Sides without a valid opponent are retained with null scores and points."""
    outcome_columns = (
        *_CORRECTED_SCORES,
        "match_points",
        "losing_bonus_point",
        "try_bonus_point",
        "total_points",
    )
    is_scored = has_valid_opponent()
    return scored.select(
        surrogate_key("team_id").alias("team_key"),
        "match_id",
        *side_context_columns(),
        *get_measure_columns(scored),
        *(F.when(is_scored, F.col(name)).alias(name) for name in outcome_columns),
    )


def completed_sides(scored: DataFrame) -> DataFrame:
    """Return both sides of each completed match, adding `season`, `is_home`, `result` and `bonus_points`."""
    return filter_not_null(
        scored.where(has_valid_opponent()), "reported_score", "opponent_reported_score"
    ).withColumns(
        {
            "season": season_of(F.col("match_day")),
            "is_home": F.col("at_home"),
            "result": scoring.result_letter(
                F.col("team_score"), F.col("opponent_score")
            ),
            "bonus_points": F.col("losing_bonus_point") + F.col("try_bonus_point"),
        }
    )


def fill_missing_competitions(
    sides: DataFrame, rescued_matches: DataFrame
) -> DataFrame:
    """Fill a null `competition_id` from `rescued_matches`, falling back to `UNKNOWN_COMPETITION`."""
    inferred = rescued_matches.select("match_id", "rescued_by")
    competition = F.coalesce("competition_id", "rescued_by", F.lit(UNKNOWN_COMPETITION))
    return (
        sides.join(inferred, "match_id", "left")
        .withColumn("competition_id", competition)
        .drop("rescued_by")
    )

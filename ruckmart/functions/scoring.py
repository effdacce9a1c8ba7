"""Column expressions for match scores and league points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ruckmart.config import ScoringRules

# The only team measures that scores and league points depend on.
SCORING_MEASURES = (
    "tries",
    "penalty_tries",
    "conversions",
    "penalty_goals",
    "drop_goals",
)


def derive_score(rules: ScoringRules) -> Column:
    """Derive the score from a row's scoring measures. A null `tries` means no usable stats and returns null."""
    point_values = {
        "conversions": rules.conversion_value,
        "penalty_goals": rules.penalty_goal_value,
        "drop_goals": rules.drop_goal_value,
    }
    if rules.penalty_tries_in_derived_score:
        point_values["penalty_tries"] = rules.penalty_try_value
    return sum(
        (F.zeroifnull(name) * value for name, value in point_values.items()),
        F.col("tries") * rules.try_value,
    )


def detect_score_swap(
    reported: tuple[str, str], derived: tuple[str, str], rules: ScoringRules
) -> Column:
    """Return whether two reported scores are swapped. Both column pairs must list the teams in the same order.

    Scores are swapped if each is within tolerance of the opponent's derived score and swapping strictly reduces
    the total error, which never holds for a draw. Return false if any input is null.
    """
    original_errors = [
        F.abs(F.col(score) - F.col(expected))
        for score, expected in zip(reported, derived)
    ]
    swapped_errors = [
        F.abs(F.col(score) - F.col(expected))
        for score, expected in zip(reported, reversed(derived))
    ]
    within_tolerance = F.greatest(*swapped_errors) <= rules.swap_tolerance
    reduces_error = (
        swapped_errors[0] + swapped_errors[1] < original_errors[0] + original_errors[1]
    )
    return F.coalesce(within_tolerance & reduces_error, F.lit(False))


def match_points(score: Column, opponent_score: Column, rules: ScoringRules) -> Column:
    """Return the league points for a win, draw or loss, or null if either score is null."""
    return (
        F.when(score > opponent_score, rules.win_points)
        .when(score == opponent_score, rules.draw_points)
        .when(score < opponent_score, rules.loss_points)
        .cast("long")
    )


def result_letter(score: Column, opponent_score: Column) -> Column:
    """Return `W`, `D` or `L`, or null if either score is null."""
    return (
        F.when(score > opponent_score, "W")
        .when(score == opponent_score, "D")
        .when(score < opponent_score, "L")
    )


def losing_bonus(score: Column, opponent_score: Column, rules: ScoringRules) -> Column:
    """Return 1 for a defeat within the losing bonus margin, otherwise 0."""
    is_narrow_defeat = (score < opponent_score) & (
        opponent_score - score <= rules.losing_bonus_margin
    )
    return F.zeroifnull(is_narrow_defeat.cast("long"))


def try_bonus(tries: Column, penalty_tries: Column, rules: ScoringRules) -> Column:
    """Return 1 if the try bonus threshold is met, regardless of the result, otherwise 0. Nulls count as 0."""
    total_tries = F.zeroifnull(tries)
    if rules.penalty_tries_in_try_bonus:
        total_tries += F.zeroifnull(penalty_tries)
    return (total_tries >= rules.try_bonus_threshold).cast("long")


def total_points() -> Column:
    """Return match points plus both bonus points, or null if the match has no result."""
    return (
        F.col("match_points") + F.col("losing_bonus_point") + F.col("try_bonus_point")
    )

"""Club ratings. Ratings stay in a DataFrame, so the number of clubs is not limited by a single machine."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.numbers import sum_or_zero
from ruckmart.operators.joins import lookup_roles
from ruckmart.operators.rows import union_by_name
from ruckmart.plans.results import finite_margin
from ruckmart.runtime import materialize, release_materialized, materialize_iteration

# A lead of this many Elo points means ten-to-one odds.
ELO_SCALE = 400

BASE_RATING = 100

# The solver has stalled when the iterations since its last improvement exceed those before it by more than this.
_MAX_STALLED_ITERATIONS = 50


def _update_monthly_ratings(
    ratings: DataFrame, matchups: DataFrame, k_factor: float
) -> DataFrame:
    """Apply one month's matchups and return each club's updated `rating` and number of `matches` that month."""
    joined = lookup_roles(
        matchups,
        ratings,
        "team_id",
        "rating",
        {"team_id": "own", "opponent_id": "opposing"},
    )
    expected_score = F.col("matches") / (
        1 + F.pow(F.lit(10), (F.col("opposing") - F.col("own")) / ELO_SCALE)
    )
    deltas = joined.select(
        "team_id",
        "matches",
        (k_factor * (F.col("earned") - expected_score)).alias("rating"),
    )
    return (
        union_by_name([deltas, ratings.select("team_id", "rating")])
        .groupBy("team_id")
        .agg(sum_or_zero("matches").alias("matches"), F.sum("rating").alias("rating"))
    )


def elo_ratings(
    results: DataFrame, initial_rating: float = 1500, k_factor: float = 20
) -> DataFrame:
    """Compute each club's Elo rating at the end of every month in which it played.

    All matches in a month use the start-of-month ratings. Each month is therefore one join and one aggregation, and
    the iteration count scales with the number of months rather than the number of matches.
    """
    actual_score = (
        F.when(F.col("result") == "W", 1.0)
        .when(F.col("result") == "D", 0.5)
        .otherwise(0.0)
    )
    first_day = F.unix_date(F.trunc("match_day", "month")).alias("first_day")
    matchups = results.groupBy("team_id", "opponent_id", first_day).agg(
        F.count("*").alias("matches"), F.sum(actual_score).alias("earned")
    )
    matchups = materialize(matchups, "first_day")

    ratings = matchups.select(
        "team_id", F.lit(float(initial_rating)).alias("rating")
    ).distinct()
    snapshots = {}
    for (month,) in sorted(matchups.select("first_day").distinct().collect()):
        ratings = snapshots[month] = materialize(
            _update_monthly_ratings(
                ratings, matchups.where(F.col("first_day") == month), k_factor
            )
        )
    if not snapshots:
        return results.sparkSession.createDataFrame(
            [], "team_id string, month_start date, matches long, rating double"
        )
    history = union_by_name(
        snapshot.select(
            "team_id",
            F.date_from_unix_date(F.lit(month)).alias("month_start"),
            "matches",
            "rating",
        )
        for month, snapshot in snapshots.items()
    )
    history = materialize(history.where(F.col("matches") > 0))
    release_materialized(matchups, *snapshots.values())
    return history


def _solve_strengths(
    clubs: DataFrame, matchups: DataFrame, tolerance: float
) -> DataFrame:
    """Add the `strength` that solves `diagonal * strength - sum of opponents' strengths = margin_sum`.

    Uses the conjugate gradient method with a diagonal preconditioner, in the Chronopoulos and Gear (1989) form, so
    each iteration materializes its state once and computes all inner products in one aggregation. An `image`
    column holds the product of the system matrix and a vector.
    """
    static_cols = clubs.columns
    vector_cols = ["strength", "residual", "direction", "direction_image"]
    state = clubs.withColumns(
        dict.fromkeys(vector_cols, F.lit(0.0)) | {"residual": F.col("margin_sum")}
    )
    agg_exprs = [
        F.expr("zeroifnull(sum(residual * residual / diagonal)) AS energy"),
        F.expr("zeroifnull(sum(image * residual / diagonal)) AS curvature"),
        F.expr("zeroifnull(max(abs(residual))) AS worst"),
    ]
    previous_energy = previous_alpha = min_energy = float("inf")
    checkpoint, best_iteration = state, 0
    for iteration in itertools.count():
        scaled_residuals = state.selectExpr(
            "team_id AS opponent_id", "residual / diagonal AS scaled"
        )
        opponent_sums = (
            matchups.join(scaled_residuals, "opponent_id")
            .groupBy("team_id")
            .agg(F.expr("sum(matches * scaled) AS pull"))
        )
        next_state = state.join(opponent_sums, "team_id").selectExpr(
            *static_cols, *vector_cols, "residual - pull AS image"
        )
        state = checkpoint = materialize_iteration(checkpoint, next_state)
        energy, curvature, max_residual = state.agg(*agg_exprs).first()
        if max_residual <= tolerance:
            return state
        if energy < min_energy:
            min_energy, best_iteration = energy, iteration
        elif (
            not math.isfinite(energy)
            or iteration > 2 * best_iteration + _MAX_STALLED_ITERATIONS
        ):
            raise ArithmeticError(
                f"the ratings stopped improving with a residual of {max_residual}"
            )

        beta = energy / previous_energy
        alpha = energy / (curvature - beta * energy / previous_alpha)
        previous_energy, previous_alpha = energy, alpha
        direction = f"(residual / diagonal + {beta!r}D * direction)"
        direction_image = f"(image + {beta!r}D * direction_image)"
        state = state.selectExpr(
            *static_cols,
            f"strength + {alpha!r}D * {direction} AS strength",
            f"residual - {alpha!r}D * {direction_image} AS residual",
            f"{direction} AS direction",
            f"{direction_image} AS direction_image",
        )


def adjusted_ratings(
    results: DataFrame, prior_matches: float = 5, tolerance: float = 1e-7
) -> DataFrame:
    """Rate clubs by score margin, adjusted for opponent strength, so that leagues can be compared.

    A club's strength is its mean margin plus its opponents' mean strength, both shrunk towards 0 by a prior of
    `prior_matches` draws against average clubs. Each strength is within `tolerance` of the exact solution.
    A match with an infinite score counts as played, with a margin of 0.
    """
    matchups = materialize(
        results.groupBy("team_id", "opponent_id").agg(
            F.count("*").alias("matches"),
            sum_or_zero(finite_margin()).alias("margin_sum"),
        )
    )
    clubs = (
        matchups.groupBy("team_id")
        .agg(F.sum("matches").alias("matches"), F.sum("margin_sum").alias("margin_sum"))
        .withColumn("diagonal", F.col("matches") + float(prior_matches))
    )
    # The matrix is diagonally dominant by `prior_matches`, so bounding the residuals also bounds the errors.
    solution = _solve_strengths(clubs, matchups, tolerance * prior_matches)
    release_materialized(matchups)
    opponent_strength_sum = (
        F.col("diagonal") * F.col("strength") - F.col("margin_sum") + F.col("residual")
    )
    return solution.select(
        "team_id",
        "matches",
        "margin_sum",
        (BASE_RATING + F.col("strength")).alias("rating"),
        (BASE_RATING + opponent_strength_sum / F.col("matches")).alias(
            "schedule_rating"
        ),
    )

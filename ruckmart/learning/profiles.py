"""Team and player feature profiles: style clustering, similarity search and outlier detection."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.numbers import is_finite
from ruckmart.learning.clustering import k_means
from ruckmart.learning.features import scale_to_unit_variance
from ruckmart.operators.neighbours import nearest_neighbours
from ruckmart.operators.rows import distinct_rows, filter_not_null
from ruckmart.plans.staging import SIDE_KEY, filter_known_players
from ruckmart.runtime import materialize

STYLE_MEASURES = ("carries", "passes", "kicks", "offloads")
PLAYER_PROFILE_MEASURES = (
    "carries",
    "metres_carried",
    "passes",
    "kicks",
    "tackles_made",
    "lineouts_won",
)
OUTLIER_MEASURES = (
    "carries",
    "passes",
    "kicks",
    "metres_carried",
    "tackles_missed",
    "penalties_conceded",
)

# Minimum number of complete rows required to build a profile.
PROFILE_MIN_ROWS = 5

# One row in a thousand would exceed this if the six measures were jointly normal (chi-squared, 6 degrees of freedom).
OUTLIER_THRESHOLD = 22.46

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def _mean_profiles(
    df: DataFrame, key: str, measures: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the mean measures for each `key` with enough `matches`, and the names of the mean columns."""
    mean_cols = [f"mean_{measure}" for measure in measures]
    means = df.groupBy(key).agg(
        F.count("*").alias("matches"),
        *(F.avg(measure).alias(name) for measure, name in zip(measures, mean_cols)),
    )
    return materialize(means.where(F.col("matches") >= PROFILE_MIN_ROWS)), mean_cols


def team_style_clusters(current_stats: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster teams with k-means on their mean carries, passes, kicks and offloads."""
    teams, mean_cols = _mean_profiles(
        filter_not_null(current_stats, *STYLE_MEASURES), "team_id", STYLE_MEASURES
    )
    return teams.withColumn(
        "style", k_means(teams, scale_to_unit_variance(teams, mean_cols), num_clusters)
    )


def similar_players(player_stats: DataFrame, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours of each player with enough matches, by scaled mean measures."""
    complete_df = filter_known_players(
        filter_not_null(player_stats, *PLAYER_PROFILE_MEASURES)
    )
    deduped_df = distinct_rows(complete_df, "player_id", *PLAYER_PROFILE_MEASURES)
    players, mean_cols = _mean_profiles(
        deduped_df, "player_id", PLAYER_PROFILE_MEASURES
    )
    profiles = players.select("player_id", *scale_to_unit_variance(players, mean_cols))
    return nearest_neighbours(profiles, "player_id", mean_cols, k).withColumnRenamed(
        "neighbour", "neighbour_id"
    )


def _squared_mahalanobis(df: DataFrame, cols: Sequence[str]) -> Column:
    """Return each row's squared Mahalanobis distance from the mean of `df`, or null if the covariance is singular."""
    means_sql = ", ".join(f"avg({name})" for name in cols)
    covariances_sql = ", ".join(
        f"covar_samp({min(x, y)}, {max(x, y)})" for x in cols for y in cols
    )
    count, means, covariance = df.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covariances_sql})"
    ).first()
    null_score = F.lit(None).cast("double")
    if count <= len(cols):
        return null_score
    covariance = np.reshape(covariance, (len(cols), len(cols)))
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return null_score
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    centred_cols = [F.col(name) - mean for name, mean in zip(cols, means)]
    return sum(
        sum(col * weight for col, weight in zip(centred_cols, row)) ** 2
        for row in whitening.tolist()
    )


def unusual_team_rows(current_stats: DataFrame) -> DataFrame:
    """Score each complete team row by squared Mahalanobis distance over six measures, and flag outliers."""
    complete_df = current_stats.select(*SIDE_KEY, *OUTLIER_MEASURES)
    for name in OUTLIER_MEASURES:
        complete_df = complete_df.where(is_finite(F.col(name)))
    complete_df = materialize(complete_df)
    scored_df = complete_df.select(
        *SIDE_KEY, _squared_mahalanobis(complete_df, OUTLIER_MEASURES).alias("score")
    )
    return scored_df.withColumn(
        "is_unusual", F.coalesce(F.col("score") > OUTLIER_THRESHOLD, F.lit(False))
    )

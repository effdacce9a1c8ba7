"""Three-stage k-means clustering.

A single k-means fit can converge to a poor local optimum, and restarts on the full dataset are expensive. The data is
therefore first reduced to a few dozen weighted centres. Many restarts on those centres find a good initialization,
and Lloyd's algorithm then runs on the full dataset until convergence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FINE_CLUSTERS_PER_GROUP = 24
_RESTARTS = 200


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centres).sum(axis=2)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to `k` centres in proportion to weight times squared distance to the nearest chosen one (k-means++)."""
    indices, sampling_weights = [], weights
    while len(indices) < k and sampling_weights.any():
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_local_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on the driver from the given centres, and return the final weighted cost and centres."""
    best_fit = float("inf"), centres
    while True:
        sq_dists = _squared_distances(points, centres)
        membership = np.eye(len(centres))[sq_dists.argmin(axis=1)].T * weights
        if (cost := float(sq_dists.min(axis=1) @ weights)) >= best_fit[
            0
        ] or not membership.any(axis=1).all():
            return best_fit
        best_fit = (cost, centres)
        centres = membership @ points / membership.sum(axis=1, keepdims=True)


def _squared_distances_to_centres(centres: list[list[float]], point: Column) -> Column:
    def squared_distance(centre: Column) -> Column:
        diffs = F.zip_with(point, centre, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.transform(F.lit(sorted(centres)), squared_distance)


def _nearest_centre_index(sq_dists: Column) -> Column:
    return F.array_position(sq_dists, F.array_min(sq_dists)) - 1


def _refine_centres(
    df: DataFrame, point: Column, centres: list[list[float]]
) -> list[list[float]]:
    """Run Lloyd's algorithm on all rows, one aggregation per step, until the cost converges or a cluster is empty."""
    best_cost, best_centres = float("inf"), centres
    while True:
        sq_dists = _squared_distances_to_centres(centres, point)
        mean = F.array(*(F.avg(point[axis]) for axis in range(len(centres[0]))))
        clusters = (
            df.groupBy(_nearest_centre_index(sq_dists))
            .agg(mean, F.sum(F.array_min(sq_dists)))
            .collect()
        )
        if (cost := sum(cluster[2] for cluster in clusters)) >= best_cost * (
            1 - 1e-9
        ) or len(clusters) < len(centres):
            return best_centres
        best_cost, best_centres, centres = (
            cost,
            centres,
            [cluster[1] for cluster in clusters],
        )


def k_means(df: DataFrame, features: Sequence[Column], k: int, seed: int = 0) -> Column:
    """Fit up to `k` centres on `features`, and return a column with the 0-based index of each row's nearest centre."""
    if df.isEmpty():
        return F.lit(0).cast("long")
    point = F.array(*features)
    model = KMeans(k=k * _FINE_CLUSTERS_PER_GROUP, seed=seed).fit(
        df.select(array_to_vector(point).alias("features"))
    )
    non_empty = [
        (centre, size)
        for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    points, weights = map(np.array, zip(*non_empty))

    # Half of the initializations ignore the weights, making isolated outliers even more likely to be chosen.
    rng = np.random.default_rng(seed)
    initializations = (
        _init_kmeans_plus_plus(points, weights ** (restart % 2), k, rng)
        for restart in range(_RESTARTS)
    )
    _, centres = min(
        (_run_local_lloyd(points, weights, init) for init in initializations),
        key=lambda fit: fit[0],
    )
    return _nearest_centre_index(
        _squared_distances_to_centres(
            _refine_centres(df, point, centres.tolist()), point
        )
    )

"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

Space is recursively partitioned at quantiles until every cell holds a bounded number of sites (distinct points).
The tree of cells is stored as DataFrames. A point's neighbours within its own cell give an upper bound on its search
radius. The point is then routed down the tree to only those cells whose bounding boxes are within that radius.

Cells are large, so each point probes only a few. The task that searches a cell recursively bisects it in the same
way, down to small blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.joins import lookup
from ruckmart.operators.ranking import top_k_per_group
from ruckmart.operators.rows import estimate_task_count
from ruckmart.runtime import materialize, release_materialized, register_module_by_value

register_module_by_value(__name__)

_SPLITS_PER_LEVEL = 8
_SITES_PER_TASK = 50_000
_BLOCK_SITES = 256
_PROBES_PER_STEP = 512
_MAX_PAIRS_IN_MEMORY = 250_000
_PROBES_PER_SITE = 2

# Relative padding for search radii, so that floating-point error never excludes a point on the boundary.
_TOLERANCE = 1e-9

# Probe indices, site indices and squared distances.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _compute_cell_stats(sites: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Compute each cell's size, bounding box and split points along its highest-variance axis."""
    quantiles = [step / _SPLITS_PER_LEVEL for step in range(1, _SPLITS_PER_LEVEL)]
    candidate_splits = (
        F.struct(
            F.stddev_pop(axis).alias("spread"),
            (F.max(axis) > F.min(axis)).alias("varies"),
            F.lit(axis_idx).alias("axis"),
            F.max(axis).alias("top"),
            F.percentile_approx(axis, quantiles, 100).alias("cuts"),
        )
        for axis_idx, axis in enumerate(axes)
    )
    return sites.groupBy("parent", "cell").agg(
        F.count("*").alias("size"),
        F.array_max(F.array(*candidate_splits)).alias("split"),
        *(F.min(axis).alias(f"low_{axis}") for axis in axes),
        *(F.max(axis).alias(f"high_{axis}") for axis in axes),
    )


def _euclidean_norm(offsets: Sequence[Column]) -> Column:
    return F.sqrt(sum(offset * offset for offset in offsets))


def _build_tree(
    sites: DataFrame, axes: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sites with their leaf `cell`, and the cell statistics for each level from the root down.

    A site's `radius` is the diagonal of the last oversized cell that contained it, so it covers enough neighbours.
    """
    levels = [materialize(_compute_cell_stats(sites, axes))]
    to_release = []
    while not (
        oversized_cells := levels[-1].where(F.col("size") > cell_size)
    ).isEmpty():
        coord = F.array(*axes)[F.col("split.axis")]
        # Always split off the points at the maximum, so that even a cell dominated by ties shrinks.
        child_idx = F.when(
            coord == F.col("split.top"), _SPLITS_PER_LEVEL - 1
        ).otherwise(
            F.array_size(
                F.filter("split.cuts", lambda split_point: split_point < coord)
            )
        )
        diagonal = _euclidean_norm(
            [F.col(f"high_{axis}") - F.col(f"low_{axis}") for axis in axes]
        )
        sites = materialize(
            lookup(sites, oversized_cells.drop("parent"), ["cell"]).select(
                "site",
                *axes,
                F.col("cell").alias("parent"),
                F.concat_ws("", "cell", child_idx).alias("cell"),
                F.coalesce(diagonal * (1 + _TOLERANCE), "radius").alias("radius"),
            )
        )
        release_materialized(*to_release)
        to_release = [sites]
        levels.append(materialize(_compute_cell_stats(sites, axes)))
    return sites, levels


def _coordinates(sites: pa.Table, axes: Sequence[str]) -> np.ndarray:
    """Return a coordinate matrix with one row per axis and one column per site."""
    return np.stack([sites[axis].to_numpy() for axis in axes]).astype(float, copy=False)


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    return sum(np.square(offset) for offset in offsets)


def _split_at_median(points: np.ndarray, site_idx: np.ndarray) -> list[np.ndarray]:
    """Split `site_idx` in half at the median of those points' highest-variance axis."""
    coords = points.take(site_idx, axis=1)
    middle = len(site_idx) // 2
    return np.split(
        site_idx[np.argpartition(coords[coords.var(axis=1).argmax()], middle)], [middle]
    )


def _tighten_radii(sites: pa.Table, axes: Sequence[str], k: int) -> pa.Table:
    """Shrink each radius to the distance to the `k`-th nearest site in the same block, counting the site itself."""
    if sites.num_rows < k:
        return sites
    points = _coordinates(sites, axes)
    radii = np.empty(sites.num_rows)
    stack = [np.arange(sites.num_rows)]
    while stack:
        if len(site_idx := stack.pop()) > max(_BLOCK_SITES, 2 * k):
            stack += _split_at_median(points, site_idx)
        else:
            sq_dists = sum(
                np.square(np.subtract.outer(coords, coords))
                for coords in points.take(site_idx, axis=1)
            )
            radii[site_idx] = np.sqrt(np.partition(sq_dists, k - 1, axis=1)[:, k - 1])
    return sites.set_column(
        sites.column_names.index("radius"), "radius", pa.array(radii * (1 + _TOLERANCE))
    )


def _iter_candidate_blocks(
    probes: np.ndarray, sq_radii: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe indices, each with a block of site indices whose bounding box is within their radii."""
    stack = [(np.arange(probes.shape[1]), np.arange(points.shape[1]))]
    while stack:
        probe_idx, site_idx = stack.pop()
        block = points.take(site_idx, axis=1)
        queries = probes.take(probe_idx, axis=1)
        offsets = queries - queries.clip(
            block.min(axis=1, keepdims=True), block.max(axis=1, keepdims=True)
        )
        probe_idx = probe_idx[_squared_norms(offsets) <= sq_radii[probe_idx]]
        if len(site_idx) <= _BLOCK_SITES:
            for start in range(0, len(probe_idx), _PROBES_PER_STEP):
                yield probe_idx[start : start + _PROBES_PER_STEP], site_idx
        elif len(probe_idx):
            stack += [(probe_idx, half) for half in _split_at_median(points, site_idx)]


def _find_candidate_pairs(
    probes: np.ndarray, sq_radii: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prefilter (probe, point) pairs with one matrix product, allowing for rounding so that no match is lost."""
    probes = probes - points[:, :1]
    points = points - points[:, :1]
    lower_bounds = (-2 * probes.T) @ points
    lower_bounds += _squared_norms(points) * (1 - _TOLERANCE)
    out_of_range = (
        lower_bounds > (sq_radii - _squared_norms(probes) * (1 - _TOLERANCE))[:, None]
    )
    return np.divmod(np.flatnonzero(~out_of_range), points.shape[1])


def _keep_nearest(candidates: Sequence[_Pairs], k: int) -> _Pairs:
    rows, cols, sq_dists = map(np.concatenate, zip(*candidates))
    order = np.lexsort((cols, sq_dists, rows))
    counts = np.bincount(rows)
    nearest = order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]
    return rows[nearest], cols[nearest], sq_dists[nearest]


def _search_cell(
    probes: pa.Table, sites: pa.Table, axes: Sequence[str], k: int
) -> pa.Table:
    """Find up to `k` nearest sites in one cell within each probe's radius. Ties are broken by lowest site ID."""
    sites = sites.sort_by("site")
    queries = _coordinates(probes, axes)
    points = _coordinates(sites, axes)
    sq_radii = np.square(probes["radius"].to_numpy())
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    num_buffered = 0
    for probe_idx, site_idx in _iter_candidate_blocks(queries, sq_radii, points):
        rows, cols = _find_candidate_pairs(
            queries.take(probe_idx, axis=1),
            sq_radii[probe_idx],
            points.take(site_idx, axis=1),
        )
        rows, cols = probe_idx[rows], site_idx[cols]
        sq_dists = _squared_norms(
            queries.take(rows, axis=1) - points.take(cols, axis=1)
        )
        in_range = sq_dists <= sq_radii[rows]
        candidates.append((rows[in_range], cols[in_range], sq_dists[in_range]))
        num_buffered += len(rows)
        if num_buffered >= _MAX_PAIRS_IN_MEMORY:
            candidates = [_keep_nearest(candidates, k)]
            num_buffered = 0
    rows, cols, sq_dists = _keep_nearest(candidates, k)
    return pa.table(
        {
            "site": probes["site"].take(rows),
            "near_site": sites["site"].take(cols),
            "distance": np.sqrt(sq_dists),
        }
    )


def salt_cells(
    probes: DataFrame, sites: DataFrame, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's probes into bounded-size buckets (`party`) and replicate its sites to every bucket."""
    bucket_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / bucket_size).alias("parties")
    )
    salt = F.pmod(F.xxhash64("site"), F.col("parties"))
    salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    return (
        lookup(probes, bucket_counts, ["cell"], "inner")
        .withColumn("party", salt)
        .drop("parties"),
        lookup(sites, bucket_counts, ["cell"], "inner")
        .withColumn("party", salts)
        .drop("parties"),
    )


def _nearest_sites(
    sites: DataFrame, axes: Sequence[str], k: int, cell_size: int
) -> DataFrame:
    """Return candidate (`site`, `near_site`) pairs that include each site's `k` nearest, counting the site itself."""
    sites, levels = _build_tree(sites, axes, max(cell_size, k))
    tasks = max(estimate_task_count(sites), sites.count() // _SITES_PER_TASK)
    sites = sites.select("site", *axes, "cell", "radius").repartition(tasks, "cell")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in sites.dtypes)
    probes = sites.groupBy("cell").applyInArrow(
        lambda cell: _tighten_radii(cell, axes, k), schema
    )

    box_dist = _euclidean_norm(
        [
            F.expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)")
            for axis in axes
        ]
    )
    # A cell ID is its path from the root, one digit per level. Every probe starts at the root (the empty path).
    probes = probes.withColumn("cell", F.left("cell", F.lit(0)))
    for level in levels[1:]:
        children = probes.withColumnRenamed("cell", "parent").join(
            level.drop("split"), "parent"
        )
        probes = children.where(box_dist <= F.col("radius")).select(*sites.columns)

    id_type = dict(sites.dtypes)["site"]
    salted_probes, salted_sites = salt_cells(
        materialize(probes), sites, cell_size * _PROBES_PER_SITE
    )
    return (
        salted_probes.repartition(tasks, "cell", "party")
        .groupBy("cell", "party")
        .cogroup(
            salted_sites.repartition(tasks, "cell", "party").groupBy("cell", "party")
        )
        .applyInArrow(
            lambda cell_probes, cell_sites: _search_cell(
                cell_probes, cell_sites, axes, k
            ),
            f"site {id_type}, near_site {id_type}, distance double",
        )
    )


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int, cell_size: int = 65_536
) -> DataFrame:
    """Return each point's `k` nearest other points as `key`, `place` (rank), `neighbour` and Euclidean `distance`.

    The `axes` columns must hold finite doubles. Identical points are deduplicated into one site and searched once.
    `points` is read several times and should be materialized. `cell_size` affects only performance.
    """
    root_cols = {"parent": F.lit(""), "cell": F.lit(""), "radius": F.lit(float("inf"))}
    sites = materialize(
        points.groupBy(*axes).agg(F.min(key).alias("site")).withColumns(root_cols)
    )
    members = lookup(points, sites, axes, "inner").select(key, "site")
    # Keeping k + 1 points per site is enough to leave k neighbours after excluding the self-match.
    neighbours = top_k_per_group(members, ["site"], [key], k + 1).selectExpr(
        "site AS near_site", f"{key} AS neighbour"
    )
    pairs = top_k_per_group(
        _nearest_sites(sites, axes, k + 1, cell_size),
        ["site"],
        ["distance", "near_site"],
        k + 1,
    )
    candidates = members.join(pairs.drop("place").join(neighbours, "near_site"), "site")
    ranked = top_k_per_group(
        candidates.where(F.col(key) != F.col("neighbour")),
        [key],
        ["distance", "neighbour"],
        k,
    )
    return ranked.select(key, "place", "neighbour", "distance")

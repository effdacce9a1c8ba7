"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Edges have columns `high` and `low`, with `high > low`. Each step is an aggregation and a join, and neither increases
the edge count. A path of n nodes converges in O(log^2 n) iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.joins import lookup
from ruckmart.runtime import materialize, materialize_iteration


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges), {"low": "node"})
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's lower neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), {"high": "node"}, "inner")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, which leads to its root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return degrees.where(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping from each non-root node (`high`) to its component's minimum node (`low`)."""
    edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_iteration(edges, _small_star(_large_star(edges)))
    return edges


def cluster_members(
    members: DataFrame, memberships: DataFrame, id_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add `cluster` to `members`: the minimum member ID transitively reachable through shared groups.

    Each member is linked to its group's minimum ID, so the edge count is linear in group size rather than quadratic.
    `memberships` is read twice and should be materialized.
    """
    min_members = memberships.groupBy(*group_cols).agg(F.min(id_col).alias("low"))
    edges = lookup(memberships, min_members, group_cols, "inner").select(
        F.col(id_col).alias("high"), "low"
    )
    with_roots = lookup(members, find_component_roots(edges), {id_col: "high"})
    return with_roots.withColumn("cluster", F.coalesce("low", id_col)).drop("low")

"""Exact co-occurrence counts for pairs of members that share many groups.

Small groups have a bounded number of pairs, which are counted directly. Large groups generate candidate pairs only
from members that belong to enough large groups to reach the minimum support through those alone.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.joins import keep_matching, lookup, lookup_roles
from ruckmart.operators.ranking import top_k_per_group
from ruckmart.operators.rows import estimate_task_count
from ruckmart.runtime import materialize

_MEMBERS_PER_BLOCK = 256

# Approximate limit on the pairs a task generates, since it holds aggregation state for every distinct pair.
_PAIRS_PER_TASK = 2_500_000


def _pair_aggregates() -> list[Column]:
    return [
        F.count("*").alias("together"),
        F.sum("value").alias("total"),
        F.count("value").alias("valued"),
    ]


def _count_small_group_pairs(groups: DataFrame) -> DataFrame:
    """Explode and count all pairs. Adjacent groups share a partition, so most repeats are aggregated map-side."""
    count, max_size = groups.agg(F.count("*"), F.max(F.array_size("members"))).first()
    tasks = max(
        estimate_task_count(groups),
        math.ceil(count * math.comb(max_size or 0, 2) / _PAIRS_PER_TASK),
    )
    return (
        groups.repartitionByRange(tasks, "group")
        .withColumn("members", F.sort_array("members"))
        .select("value", "members", F.posexplode("members").alias("index", "a"))
        .select(
            "value",
            "a",
            F.explode(F.slice("members", F.col("index") + 2, F.size("members"))).alias(
                "b"
            ),
        )
        .groupBy("a", "b")
        .agg(*_pair_aggregates())
    )


def generate_pairs_by_block(memberships: DataFrame) -> DataFrame:
    """Generate each group's pairs `a < b` with their `rest` values. Tasks join pairs of blocks, not whole groups."""
    num_blocks = F.ceil(F.col("group.size") / _MEMBERS_PER_BLOCK)
    memberships = memberships.withColumn(
        "own", F.pmod(F.xxhash64("member"), num_blocks)
    )
    memberships = memberships.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    left = memberships.selectExpr(
        "group", "own AS block_a", "other AS block_b", "member AS a", "rest AS rest_a"
    )
    right = memberships.selectExpr(
        "group", "other AS block_a", "own AS block_b", "member AS b", "rest AS rest_b"
    )
    keys = ["group", "block_a", "block_b"]
    tasks = int(memberships.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(tasks, *keys)
        .join(right.repartition(tasks, *keys).hint("merge"), keys)
        .where("a < b")
    )


def large_group_candidates(
    memberships: DataFrame, min_support: int, listed_groups: int
) -> DataFrame:
    """Return candidate pairs that may share `min_support` large groups, given `group` and `member` rows.

    Uses prefix filtering: a qualifying pair shares at least `min_support - 1` groups larger than its smallest shared
    group, so each member's largest groups can be skipped. In the remaining groups, each row carries the member's
    larger groups, and a pair is pruned immediately if these lists overlap too little. Members of more than
    `listed_groups` groups carry no list, so their pairs skip this overlap check.
    """
    top_groups = top_k_per_group(
        memberships, ["member"], [F.desc("group")], max(listed_groups + 1, min_support)
    )
    lists = top_groups.groupBy("member").agg(
        F.sort_array(F.collect_list("group"), asc=False).alias("groups")
    )
    prefixes = lookup(memberships, lists, ["member"], "inner").where(
        F.col("group") <= F.get("groups", min_support - 1)
    )
    hashes = F.transform(
        F.filter("groups", lambda group: group > F.col("group")),
        lambda group: F.xxhash64(group),
    )
    suffix = F.when(F.size("groups") <= listed_groups, hashes)
    pairs = generate_pairs_by_block(
        materialize(prefixes.select("group", "member", suffix.alias("rest")))
    )
    overlap = F.array_size(F.array_intersect("rest_a", "rest_b"))
    return pairs.where(F.coalesce(overlap >= min_support - 1, F.lit(True))).select(
        "a", "b"
    )


def _count_large_group_pairs(
    groups: DataFrame, pairs: DataFrame, min_support: int, listed_groups: int
) -> DataFrame:
    """Count shared large groups for the given `pairs` and for any that may reach `min_support` on those alone."""
    sort_key = F.struct(F.size("members").alias("size"), "group")
    memberships = materialize(
        groups.select(
            sort_key.alias("group"), "value", F.explode("members").alias("member")
        )
    )
    large_group_pairs = large_group_candidates(memberships, min_support, listed_groups)
    for role in ("a", "b"):
        pairs = keep_matching(pairs, memberships, {role: "member"})
    candidates = large_group_pairs.unionByName(pairs.select("a", "b")).distinct()

    # Join on the member with fewer groups, so that a member of every group causes no extra fan-out.
    counts = memberships.groupBy("member").count()
    candidates = lookup_roles(
        candidates, counts, "member", "count", {"a": "count_a", "b": "count_b"}
    ).dropna()
    probes = candidates.selectExpr(
        "a",
        "b",
        "if(count_a <= count_b, a, b) AS member",
        "if(count_a <= count_b, b, a) AS other",
    )
    shared = keep_matching(
        probes.join(memberships, "member"),
        memberships,
        {"group": "group", "other": "member"},
    )
    return shared.groupBy("a", "b").agg(*_pair_aggregates())


def frequent_pairs(
    groups: DataFrame, min_support: int, size_cutoff: int = 48, listed_groups: int = 256
) -> DataFrame:
    """Return every pair `a < b` that co-occurs in at least `min_support` groups.

    `groups` has a unique `group` key that sorts related groups together, an array of distinct `members`, and a
    numeric `value`. The result has `together` and `mean_value` for the shared groups, and each member's group count
    in `groups_a` and `groups_b`. `size_cutoff` (the maximum small-group size) and `listed_groups` affect only cost.
    """
    groups = materialize(groups)
    is_small = F.size("members") <= size_cutoff
    pairs = _count_small_group_pairs(groups.where(is_small))
    if not groups.where(~is_small).isEmpty():
        pairs = materialize(pairs)
        pairs = (
            pairs.unionByName(
                _count_large_group_pairs(
                    groups.where(~is_small), pairs, min_support, listed_groups
                )
            )
            .groupBy("a", "b")
            .agg(*(F.sum(name).alias(name) for name in ("together", "total", "valued")))
        )
    frequent = pairs.where(F.col("together") >= min_support).select(
        "a", "b", "together", F.try_divide("total", "valued").alias("mean_value")
    )
    group_counts = (
        groups.select(F.explode("members").alias("member")).groupBy("member").count()
    )
    return lookup_roles(
        frequent, group_counts, "member", "count", {"a": "groups_a", "b": "groups_b"}
    )

"""Exact similarity joins: generate candidates with an equi-join that has no false negatives, then verify each pair."""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.joins import anti_join, keep_matching, lookup
from ruckmart.operators.ranking import add_rank_counts
from ruckmart.operators.rows import repartition_if_small, union_by_name
from ruckmart.runtime import materialize

MAX_EDITS = 2

# Texts up to this length use deletion signatures; longer texts use segment signatures.
MAX_SHORT_TEXT_LENGTH = 40
_SEGMENTS = 8
# A segment signature shared by more than this many targets is a hot key and is split further.
_HOT_SIGNATURE_THRESHOLD = 16


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each distinct variant of a text with up to two characters deleted. Position 0 means no deletion."""
    single_deletions = """transform(sequence(0, length(text)),
        later -> struct(later AS later, left(text, later - 1) || substr(text, later + 1) AS rest))"""
    hashes = f"""transform({single_deletions}, once -> transform(sequence(0, greatest(once.later - 1, 0)),
        earlier -> xxhash64(stem, left(once.rest, earlier - 1) || substr(once.rest, earlier + 1))))"""
    return texts.selectExpr(
        "id", f"explode(array_distinct(flatten({hashes}))) AS signature"
    )


def _segment_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each text with every pair of segments removed, and return the removed segments as `text`.

    `length_deltas` lists the length changes to try for the two removed segments.
    """
    segment_pairs = ", ".join(
        f"struct({first}, {second}, {first_delta}, {second_delta})"
        for (first, second), (first_delta, second_delta) in product(
            combinations(range(_SEGMENTS), 2), length_deltas
        )
    )
    original_length = "(length(text) - first_growth - second_growth)"

    def start_of(segment: str) -> str:
        return f"int(bigint({segment}) * {original_length} div {_SEGMENTS})"

    prefix = f"left(text, {start_of('first')})"
    middle = f"substr(text, {start_of('first + 1')} + first_growth + 1, {start_of('second')} - {start_of('first + 1')})"
    suffix = f"right(text, {original_length} - {start_of('second + 1')})"
    removed_text = " || ".join(
        f"substr(text, {start_of(name)} + {shift} + 1, {start_of(f'{name} + 1')} - {start_of(name)} + {name}_growth)"
        for name, shift in (("first", "0"), ("second", "first_growth"))
    )
    exploded = texts.selectExpr(
        "*",
        f"inline(array({segment_pairs})) AS (first, second, first_growth, second_growth)",
    )
    signature = f"xxhash64(stem, {original_length}, first, second, {prefix}, {middle}, {suffix}) AS signature"
    return exploded.selectExpr("id", signature, f"{removed_text} AS text")


def signature_matches(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join two tables of `id` and `text` on shared signatures, returning `signature`, `probe_id` and `target_id`.

    Long texts that share most of their content produce hot signatures. Their removed segments, a quarter of the
    length, are then hashed again with the parent signature as `stem`, until no segment signature is hot.
    """
    shifts = range(-MAX_EDITS, MAX_EDITS + 1)
    deltas = [
        (first, second)
        for first, second in product(shifts, shifts)
        if abs(first) + abs(second) <= MAX_EDITS
    ]
    probes, targets = (
        repartition_if_small(df).withColumn("stem", F.lit(0).cast("long"))
        for df in (probes, targets)
    )
    length = F.length("text")
    probe_signatures = []
    target_signatures = []
    while True:
        probe_signatures.append(
            _deletion_signatures(
                probes.where(length <= MAX_SHORT_TEXT_LENGTH + MAX_EDITS)
            )
        )
        target_signatures.append(
            _deletion_signatures(targets.where(length <= MAX_SHORT_TEXT_LENGTH))
        )
        probes = _segment_signatures(
            probes.where(length > MAX_SHORT_TEXT_LENGTH - MAX_EDITS), deltas
        )
        targets = _segment_signatures(
            targets.where(length > MAX_SHORT_TEXT_LENGTH), [(0, 0)]
        )
        hot_keys = materialize(
            targets.groupBy("signature")
            .count()
            .where(F.col("count") > _HOT_SIGNATURE_THRESHOLD)
        )
        probe_signatures.append(probes.drop("text"))
        target_signatures.append(
            anti_join(targets, hot_keys, ["signature"]).drop("text")
        )
        if hot_keys.isEmpty():
            break
        probes, targets = (
            repartition_if_small(
                materialize(
                    keep_matching(df, hot_keys, ["signature"]).withColumnRenamed(
                        "signature", "stem"
                    )
                )
            )
            for df in (probes, targets)
        )
    # Force a sort-merge join: Spark estimates the signatures at the size of the input texts and would broadcast
    # hundreds of times more data than it expects.
    target_index = (
        union_by_name(target_signatures)
        .withColumnRenamed("id", "target_id")
        .hint("merge")
    )
    return (
        union_by_name(probe_signatures)
        .withColumnRenamed("id", "probe_id")
        .join(target_index, "signature")
    )


def find_fuzzy_matches(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all `probe` and `target` pairs within two edits of each other, with their Levenshtein `distance`.

    Matching texts become equal after deleting up to two characters from each, a filter with few false positives.
    Long targets have too many deletion variants, so they are split into eight segments instead: two edits leave
    six segments intact, and those appear in the probe shifted by at most two positions.
    """
    probes, targets = (
        materialize(
            df.selectExpr(f"xxhash64({name}) AS id", f"{name} AS text").distinct()
        )
        for df, name in ((probes, "probe"), (targets, "target"))
    )
    candidates = signature_matches(probes, targets).drop("signature").distinct()
    pairs = lookup(candidates, probes.toDF("probe_id", "probe"), ["probe_id"], "inner")
    pairs = lookup(pairs, targets.toDF("target_id", "target"), ["target_id"], "inner")
    distance = F.levenshtein("probe", "target", MAX_EDITS).cast("long")
    return pairs.select("probe", "target", distance.alias("distance")).where(
        F.col("distance") >= 0
    )


def find_similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return all set pairs `a < b` with Jaccard `similarity` of at least `threshold`, and their `shared` member count.

    `memberships` must have distinct rows of `set` and `member`. Uses prefix filtering (Bayardo et al., WWW 2007):
    with members sorted by ascending frequency, similar sets must share a member in their prefixes. Only the prefixes
    are joined, so very frequent members generate no candidates.
    """
    memberships = materialize(memberships)
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("frequency"))
    with_frequency = materialize(lookup(memberships, frequencies, ["member"], "inner"))
    ranked = add_rank_counts(with_frequency, ["set"], [F.col("frequency")])
    shared_members = materialize(ranked.where(F.col("frequency") > 1))

    def select_prefix(role: str, min_overlap: float) -> DataFrame:
        """Return each set's prefix members for a required overlap of `min_overlap`, as a fraction of its size."""
        prefix = shared_members.where(
            F.col("group_size") - F.col("ahead")
            >= F.col("group_size") * min_overlap - 1e-9
        )
        return prefix.selectExpr(
            "member", f"set AS {role}", f"group_size AS {role}_size"
        )

    candidates = (
        select_prefix("small", 2 * threshold / (1 + threshold))
        .join(select_prefix("large", threshold), "member")
        .where("(small_size, small) < (large_size AS small_size, large AS small)")
        .where(F.col("small_size") / F.col("large_size") >= threshold)
        .drop("member")
        .distinct()
    )
    small_set_members = candidates.join(
        shared_members.selectExpr("set AS small", "member"), "small"
    )
    overlaps = (
        keep_matching(
            small_set_members, shared_members, {"large": "set", "member": "member"}
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
    return overlaps.selectExpr(
        "least(small, large) AS a",
        "greatest(small, large) AS b",
        "shared",
        "shared / (small_size + large_size - shared) AS similarity",
    ).where(F.col("similarity") >= threshold)

"""Mix possibly overlapping data sources to match target weights.

Document sizes are aggregated by pattern (the set of sources a document belongs to), and a minimum-cost flow over those
few patterns decides how much each contributes to each source. A pattern's documents are then ordered on a ring by a
seeded hash (`draw`), and its sources are assigned consecutive arcs, wrapping around for repeats. Only the arc
boundaries have to be located. Each document's hash is compared with them, so the documents are never shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.llm.source_flow import Pattern, allocate_capped_targets, allocate_quotas
from ruckmart.llm.steps import materialize_and_clean_shuffle
from ruckmart.runtime import release_materialized

# A weight per source, or a function that returns the weights for all sources, sorted by code point with null last.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Limit on source memberships, summed over distinct patterns, since the plan is built on the driver and broadcast.
MAX_MEMBERSHIPS = 200_000
_ARC_SCHEMA = "pattern array<string>, source string, source_size long, target double, place int, laps long, rest long"


def _pattern_sizes(documents: DataFrame) -> tuple[dict[Pattern, int], int]:
    """Return the total size of each pattern, and the document count of the most frequent pattern."""
    totals = materialize_and_clean_shuffle(
        documents.groupBy("pattern").agg(
            F.sum("size").alias("size"), F.count("*").alias("documents")
        )
    )
    memberships, max_documents = (
        totals.agg(F.sum(F.size("pattern")), F.max("documents")).fillna(0).first()
    )
    if memberships > MAX_MEMBERSHIPS:
        raise ValueError(
            f"the distinct sets of sources name over {MAX_MEMBERSHIPS} in all; mix coarser sources"
        )
    sizes = {
        tuple(pattern): size for pattern, size, _ in sorted(totals.collect(), key=repr)
    }
    release_materialized(totals)
    return sizes, max_documents


def _arc_ends(
    sizes: dict[Pattern, int], weights: Weights, budget: float, max_repeats: int
) -> list[tuple]:
    """Return `_ARC_SCHEMA` rows giving each arc's end as full passes over its ring (`laps`) plus an offset (`rest`)."""
    source_sizes = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weight_list = (
        weights(sources)
        if callable(weights)
        else [weights.get(source, 0) for source in sources]
    )
    limits = {source: max_repeats * size for source, size in source_sizes.items()}
    targets = allocate_capped_targets(
        dict(zip(sources, weight_list, strict=True)),
        limits,
        budget * sum(sizes.values()),
    )
    arc_ends = []
    for pattern, flows in allocate_quotas(
        sizes, {source: round(targets[source]) for source in sources}, max_repeats
    ).items():
        cumulative_flow = 0
        for arc_index, (source, flow) in enumerate(flows.items()):
            passes, offset = divmod(
                cumulative_flow := cumulative_flow + flow, max(sizes[pattern], 1)
            )
            arc_ends.append(
                (
                    list(pattern),
                    source,
                    source_sizes[source],
                    targets[source],
                    arc_index,
                    passes,
                    offset,
                )
            )
    return arc_ends


def _locate_arc_boundaries(
    arc_ends: DataFrame, documents: DataFrame, max_documents: int
) -> DataFrame:
    """Return each pattern's ordered `arcs`, with each boundary's hash (`draw`) and the fraction taken there (`part`).

    Hashes are bucketed into sectors by their leading bits. A boundary is located first across buckets and then within
    one, so no running sum spans more than about sqrt(`max_documents`) rows, where `max_documents` is the largest
    document count of any pattern.
    """

    def filter_boundary_ranges(ranges: DataFrame) -> DataFrame:
        with_offsets = ranges.withColumn("rest", F.col("rest") - F.col("before")).drop(
            "before"
        )
        return with_offsets.where(
            (F.col("rest") >= 0) & (F.col("rest") < F.col("size"))
        )

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("size")

    documents = documents.withColumn(
        "sector", F.shiftright("draw", 63 - max_documents.bit_length() // 2)
    )
    buckets = documents.groupBy("pattern", "sector").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn("before", sum_preceding("sector", "pattern"))
    buckets = filter_boundary_ranges(
        buckets.join(
            F.broadcast(arc_ends.select("pattern", "place", "rest")), "pattern"
        )
    )
    candidates = documents.join(
        F.broadcast(buckets.drop("size")), ["pattern", "sector"]
    )
    hashes = candidates.groupBy("pattern", "place", "rest", "draw").agg(
        F.sum("size").alias("size")
    )
    hashes = filter_boundary_ranges(
        hashes.withColumn("before", sum_preceding("draw", "pattern", "place"))
    )
    hashes = hashes.select(
        "pattern", "place", "draw", (F.col("rest") / F.col("size")).alias("part")
    )
    arc = F.struct("place", "source", "source_size", "target", "laps", "draw", "part")
    boundaries = arc_ends.join(hashes, ["pattern", "place"], "left")
    return boundaries.groupBy("pattern").agg(
        F.array_sort(F.collect_list(arc)).alias("arcs")
    )


def plan_mix(
    documents: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    whole_documents: bool = True,
) -> DataFrame:
    """Plan how many tokens to sample from each document. `sources` is an array of names and `size` is a token count.

    The token budget, `budget` times the total size of all documents, is allocated to sources by weight. Each target is
    capped at `max_repeats` times the source's size, and the excess is redistributed. No document is sampled more than
    `max_repeats` times in total, so overlapping sources may jointly miss their targets. With `whole_documents`, each
    arc ends at the nearest document boundary. Otherwise its last document is partially sampled, and targets are met
    to the token.

    The result has one row per input row: the original row nested in the struct `document` to avoid name collisions,
    its `size`, the tokens `taken` including repeats, and `shares`, which lists for each of its sources the `source`,
    `source_size`, `target` and the tokens `taken` from this document.

    Null is a valid source name. A document with a null or empty source array, or a null size, is never sampled. A
    source without a weight gets no tokens. Rows with the same `doc_id`, size and sources are all counted and treated
    identically. The mix is deterministic for a given `seed`, regardless of input partitioning. Empty input produces
    an empty result.
    """
    pattern = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        pattern.alias("pattern"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
    )
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "document.doc_id", "size"))
    metadata = materialize_and_clean_shuffle(rows.select("pattern", "size", "draw"))
    sizes, max_documents = _pattern_sizes(metadata)
    arc_ends = documents.sparkSession.createDataFrame(
        _arc_ends(sizes, weights, budget, max_repeats), _ARC_SCHEMA
    )
    arcs = materialize_and_clean_shuffle(
        _locate_arc_boundaries(arc_ends, metadata, max_documents)
    )
    release_materialized(metadata)

    def cumulative_tokens(arc: Column) -> Column:
        """Return the tokens sampled from the document by all arcs up to and including `arc`."""
        fraction = F.round(arc["part"]) if whole_documents else arc["part"]
        last_pass = (
            F.when(F.col("draw") < arc["draw"], 1)
            .when(F.col("draw") == arc["draw"], fraction)
            .otherwise(0)
        )
        return F.coalesce(
            F.round((arc["laps"] + last_pass) * F.col("size")).cast("long"), F.lit(0)
        )

    def build_share(arc: Column, arc_index: Column) -> Column:
        tokens = cumulative_tokens(arc) - cumulative_tokens(
            F.get("arcs", arc_index - 1)
        )
        return F.struct(
            *(arc[name].alias(name) for name in ("source", "source_size", "target")),
            tokens.alias("taken"),
        )

    with_arcs = rows.join(F.broadcast(arcs), "pattern", "left")
    tokens = cumulative_tokens(F.try_element_at("arcs", F.lit(-1)))
    shares = F.transform("arcs", build_share)
    return with_arcs.select(
        "document",
        "size",
        tokens.alias("taken"),
        F.coalesce(shares, F.array()).alias("shares"),
    )


def mixed_documents(plan: DataFrame) -> DataFrame:
    """Expand a plan into its original rows, repeating each `taken / size` times, rounded to the nearest integer."""
    copies = F.coalesce(F.round(F.try_divide("taken", "size")).cast("int"), F.lit(0))
    return plan.select("document", F.explode(F.array_repeat(F.lit(0), copies))).select(
        "document.*"
    )

"""An exact Jaccard self-join on word shingles, using set-relation skipping (Wang et al., VLDB 2017).

1. Identical sets are deduplicated into one weighted node. A set is pruned if so many of its shingles are unique to it
   that it can't reach the similarity threshold with any other set.
2. Similar sets are grouped into blocks of bounded size and stored as differences from a pivot. The grouping uses
   MinHash, which affects only performance because any two blocks can still be compared.
3. The rarest shingles of every set go into an inverted index. Its posting lists are scanned with positional skipping
   (`skip_scan`) to find candidate block pairs.
4. For each candidate pair, the results for all sets are derived from those of the pivots (`SetBlock.links`).

Document pairs are never materialized. A block comparison yields a count and one edge per set. Sets in a large family
that are close to the same pivot form a clique, whose links are counted without pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ruckmart.llm.arrays import lookup_values, segment_ids, splitmix64_mix
from ruckmart.llm.batches import (
    Batches,
    to_list_array,
    columns,
    list_fields,
    slice_batches,
    rebatch_by_key,
)
from ruckmart.llm.shingle_sets import (
    SetBlock,
    min_component_labels,
    prefix_length,
    shingle_sets,
    skip_scan,
)
from ruckmart.llm.steps import (
    document_key,
    materialize_and_clean_shuffle,
    select_keyed_texts,
    find_shared_features,
    split_by_bloom_filter,
)
from ruckmart.operators.components import find_component_roots
from ruckmart.operators.joins import lookup
from ruckmart.runtime import release_materialized

_BANDS, _HASHES_PER_BAND = 6, 4
_MULTIPLIERS = splitmix64_mix(
    np.arange(1, _BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)
).astype(np.uint32) | np.uint32(1)
# Fixed per-set overhead, in shingles, which also bounds the number of sets in a block.
_SET_LOAD = 256
_SETS_PER_BATCH = 256
_INT64_LIST = pa.list_(pa.int64())
_MEMBERS_TYPE = pa.struct(
    {
        "nodes": _INT64_LIST,
        "weights": _INT64_LIST,
        "pivot": _INT64_LIST,
        "differences": pa.list_(_INT64_LIST),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "unit": pa.int64(),
        "is_clique": pa.bool_(),
        "members": _MEMBERS_TYPE,
    }
)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Shingle size and similarity threshold. `block_shingles` and `list_entries` affect only performance."""

    shingle_words: int = 5
    similarity: float = 0.8
    block_shingles: int = 1 << 18
    list_entries: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)


def _compute_batch_signatures(
    batches: Batches, rules: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        sets = shingle_sets(batch["text"], rules.shingle_words)
        minhashes = [
            np.outer(_MULTIPLIERS, s.astype(np.uint32)).min(axis=1, initial=2**32 - 1)
            for s in sets
        ]
        bands = (
            splitmix64_mix(np.concatenate(minhashes).astype(np.uint64))
            .reshape(-1, _HASHES_PER_BAND)
            .sum(axis=1)
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "doc", "version")},
                "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s) for s in sets],
                "bands": to_list_array(bands.view(np.int64), [_BANDS] * len(sets)),
            }
        )


def _unique_shingle_counts(
    keyed_texts: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Return a lower bound on the `unique` shingles of each `doc`, using exact counts within one hash range.

    The range covers 1.5 times the fraction of a set that a matching set may lack, which prunes most documents.
    """
    max_hash = min(int((1 - rules.threshold) * 3 / 2 * 2**64), 2**64 - 1)

    def sample_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = [
                s[s.view(np.uint64) <= max_hash]
                for s in shingle_sets(batch["text"], rules.shingle_words)
            ]
            doc_keys = batch["doc"].take(segment_ids([len(s) for s in sets]))
            yield pa.record_batch({"doc": doc_keys, "shingle": np.concatenate(sets)})

    shingles = keyed_texts.select("doc", "text").mapInArrow(
        sample_shingles, "doc long, shingle long"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc").alias("doc")
    )
    return (
        doc_frequencies.where(F.col("holders") == 1)
        .groupBy("doc")
        .agg(F.count("*").alias("unique"))
    )


def _compute_signatures(keyed_texts: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Compute each row's set size, digest and MinHash bands. Empty sets get per-document digests so they don't link."""
    schema = "doc_id long, doc long, version long, n_shingles long, digest binary, bands array<long>"
    signatures = keyed_texts.mapInArrow(
        lambda batches: _compute_batch_signatures(batches, rules), schema
    )
    fallback_digest = F.concat_ws(" ", "doc", "version").cast("binary")
    return signatures.withColumn(
        "digest",
        F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(fallback_digest),
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` per distinct set, with its `first` document and its row count as `weight`."""
    nodes = signatures.groupBy("digest", "n_shingles", "bands").agg(
        F.min(F.struct("doc", "version", "doc_id")).alias("first"),
        F.count("*").alias("weight"),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _filter_candidate_nodes(
    nodes: DataFrame, unique_counts: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Keep nodes that may link with another. Counts for a `doc` with multiple sets can't be used to prune them."""
    non_empty = nodes.where(F.col("n_shingles") > 0).select(
        "node", "weight", "n_shingles", "bands", "first.*"
    )
    max_distance = 1 - rules.threshold
    can_prune = (
        F.col("unique") * max_distance.denominator
        > F.col("n_shingles") * max_distance.numerator
    )
    return (
        lookup(non_empty, unique_counts, ["doc"])
        .where(~F.coalesce(can_prune, F.lit(False)))
        .drop("unique", "doc_id")
    )


def _assign_tiles(candidates: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Group nodes that share a MinHash band into a `family`, then hash-partition it into `tiles` of bounded size."""
    bands = candidates.select("node", "doc", F.explode("bands").alias("band"))
    band_families = bands.groupBy("band").agg(F.min("doc").alias("family"))
    families = (
        lookup(bands, band_families, ["band"])
        .groupBy("node")
        .agg(F.min("family").alias("family"))
    )
    members = lookup(candidates.drop("bands"), families, ["node"])
    num_tiles = F.ceil(F.sum(F.col("n_shingles") + _SET_LOAD) / rules.block_shingles)
    members = lookup(
        members, members.groupBy("family").agg(num_tiles.alias("tiles")), ["family"]
    )
    return members.withColumn(
        "tile", F.pmod(F.xxhash64("doc", "version"), F.col("tiles"))
    )


def _build_tile_blocks(
    members: pa.StructArray, is_multi_tile: bool, rules: JaccardJoinConfig
) -> Iterator[dict]:
    """Yield a tile's blocks. Each is its own index `unit`, unless it belongs to the clique around its pivot."""
    block = SetBlock.of(shingle_sets(members.field("text"), rules.shingle_words))
    nodes = members.field("node").to_numpy()
    weights = members.field("weight").to_numpy()
    in_clique = block.near_pivot(rules.threshold) & is_multi_tile
    differences = block.each_difference()
    for is_clique in np.unique(in_clique).tolist():
        indices = np.flatnonzero(in_clique == is_clique)
        block_id = int(nodes[indices].min())
        member_fields = {
            "nodes": nodes[indices],
            "weights": weights[indices],
            "pivot": block.pivot,
        }
        yield {
            "block": block_id,
            "unit": (
                ~(xxhash.xxh3_64_intdigest(block.pivot) >> 1) if is_clique else block_id
            ),
            "is_clique": is_clique,
            "members": {
                **member_fields,
                "differences": [differences[i] for i in indices],
            },
        }


def _build_blocks(
    keyed_texts: DataFrame, tiles: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    def build_partition_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, buffered_bytes = [], 0
            for members, num_tiles in zip(batch["members"], batch["tiles"].to_pylist()):
                blocks += _build_tile_blocks(members.values, num_tiles > 1, rules)
                if (
                    buffered_bytes := buffered_bytes + members.values.nbytes
                ) > rules.block_shingles:
                    yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
                    blocks, buffered_bytes = [], 0
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)

    prefiltered, _ = split_by_bloom_filter(keyed_texts.drop("doc_id"), tiles, "doc")
    texts = lookup(prefiltered, tiles, ["doc", "version"], "inner")
    members = F.collect_set(F.struct("node", "weight", "text")).alias("members")
    tile_members = texts.groupBy("family", "tiles", "tile").agg(members)
    return tile_members.mapInArrow(
        build_partition_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )


def _prefix_entries(batches: Batches, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix shingles that also occur in another block, ordered by ascending block frequency."""
    for batch in batches:
        entries = [np.empty((0, 4), np.int64)]
        for row, unit in enumerate(batch["unit"].to_pylist()):
            shared = list_fields(batch["shared"].slice(row, 1), "feature", "count")
            for shingles in SetBlock.from_arrow(batch["members"][row]).sets():
                block_frequencies = lookup_values(shingles, *shared, default=1)
                prefix = np.argsort(block_frequencies, kind="stable")[
                    : prefix_length(len(shingles), threshold)
                ]
                if len(positions := np.flatnonzero(block_frequencies[prefix] > 1)):
                    entry_columns = np.broadcast_arrays(
                        shingles[prefix[positions]], unit, len(shingles), positions
                    )
                    entries.append(np.column_stack(entry_columns))
            if len(entries) > _SETS_PER_BATCH or row == len(batch) - 1:
                yield pa.record_batch(
                    list(np.concatenate(entries).T),
                    ["shingle", "unit", "size", "position"],
                )
                del entries[1:]


def _index_entries(blocks: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    shingles = F.array_distinct(
        F.concat("members.pivot", F.flatten("members.differences"))
    )
    shared = find_shared_features(
        blocks.select("block", F.explode(shingles).alias("feature")), "block"
    )
    entries = lookup(blocks, shared, ["block"], "inner").mapInArrow(
        lambda batches: _prefix_entries(batches, rules.threshold),
        "shingle long, unit long, size long, position long",
    )
    return entries.groupBy("shingle", "unit", "size").agg(
        F.min("position").alias("position")
    )


def _candidate_unit_pairs(entries: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Find the unit pairs to compare. Long posting lists are split into parts, and every pair of parts is scanned."""

    def scan_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "list"):
            units = batch["unit"].to_numpy()
            for probes, matches in skip_scan(
                *columns(batch, "list", "size", "position"), rules.threshold
            ):
                left = np.minimum(units[probes], units[matches])
                right = np.maximum(units[probes], units[matches])
                pairs = pa.table({"left": left, "right": right}).filter(left != right)
                yield from pairs.group_by(
                    ["left", "right"], use_threads=False
                ).aggregate([]).to_batches()

    list_stats = entries.groupBy("shingle").agg(
        F.ceil(F.count("*") / rules.list_entries).alias("parts"),
        (F.min("unit") != F.max("unit")).alias("is_shared"),
    )
    postings = lookup(entries, list_stats.where("is_shared"), ["shingle"], "inner")
    postings = postings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    salt = F.pmod(F.xxhash64("unit", "size"), F.col("parts"))
    partition_key = F.xxhash64(
        "shingle", F.least(salt, "other"), F.greatest(salt, "other")
    )
    postings = postings.select(
        partition_key.alias("list"), "size", "position", "unit"
    ).repartition("list")
    return (
        postings.sortWithinPartitions("list", "size", "position")
        .mapInArrow(scan_postings, "left long, right long")
        .distinct()
    )


def _compare_sets(
    left_block: pa.StructScalar, right_block: pa.StructScalar, threshold: Fraction
) -> np.ndarray:
    """Return a (node, linked weight, smallest connected node) row for each set that has a link.

    If `right_block` is null, `left_block` is compared with itself.
    """
    is_self_join = not right_block.is_valid
    right_block = left_block if is_self_join else right_block
    (left, left_weights), (right, right_weights) = (
        (block["nodes"].values.to_numpy(), block["weights"].values.to_numpy())
        for block in (left_block, right_block)
    )
    links = SetBlock.from_arrow(left_block).links(
        SetBlock.from_arrow(right_block), threshold
    )
    roots = min_component_labels(links, left, right)
    links &= left[:, None] != right
    weights = np.concatenate([links @ right_weights, left_weights @ links])
    result = np.column_stack([np.concatenate([left, right]), weights, roots])[
        : len(left) if is_self_join else None
    ]
    return result[result[:, 1] > 0]


def _compute_links(
    blocks: DataFrame, pairs: DataFrame, rules: JaccardJoinConfig
) -> DataFrame:
    """Return rows of a `node`, a partial sum of its neighbours' weights (`links`), and a `root` it is connected to."""

    def compare_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [
                _compare_sets(left, right, rules.threshold)
                for left, right in zip(batch["ours"], batch["theirs"])
            ]
            yield pa.record_batch(
                list(np.concatenate(rows).T), ["node", "links", "root"]
            )

    def select_members(alias: str) -> DataFrame:
        return blocks.select("unit", F.col("members").alias(alias))

    block_pairs = lookup(
        lookup(pairs, select_members("ours"), {"left": "unit"}),
        select_members("theirs"),
        {"right": "unit"},
    )
    self_pairs = blocks.where(
        ~F.col("is_clique") & (F.size("members.nodes") > 1)
    ).select(F.col("members").alias("ours"))
    comparisons = block_pairs.select("ours", "theirs").unionByName(
        self_pairs, allowMissingColumns=True
    )

    zipped = F.arrays_zip(
        F.col("members.nodes").alias("node"), F.col("members.weights").alias("weight")
    )
    cliques = blocks.where("is_clique").select("unit", F.inline(zipped))
    totals = cliques.groupBy("unit").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    clique_links = lookup(cliques, totals, ["unit"]).select(
        "node", F.expr("total - weight").alias("links"), "root"
    )
    return comparisons.mapInArrow(
        compare_blocks, "node long, links long, root long"
    ).unionByName(clique_links)


def _link_nodes(
    keyed_texts: DataFrame,
    signatures: DataFrame,
    nodes: DataFrame,
    rules: JaccardJoinConfig,
) -> DataFrame:
    single_row_docs = (
        signatures.groupBy("doc").count().where(F.col("count") == 1).select("doc")
    )
    unique_counts = lookup(
        _unique_shingle_counts(keyed_texts, rules), single_row_docs, ["doc"], "inner"
    )
    candidates = materialize_and_clean_shuffle(
        _filter_candidate_nodes(nodes, unique_counts, rules)
    )
    tiles = materialize_and_clean_shuffle(_assign_tiles(candidates, rules))
    blocks = materialize_and_clean_shuffle(_build_blocks(keyed_texts, tiles, rules))
    entries = materialize_and_clean_shuffle(_index_entries(blocks, rules))
    links = materialize_and_clean_shuffle(
        _compute_links(blocks, _candidate_unit_pairs(entries, rules), rules)
    )
    release_materialized(candidates, tiles, blocks, entries)
    return links


def _compute_components(
    documents: DataFrame, rules: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row signatures, and the distinct sets with their `component` and `n_links`."""
    keyed_texts = select_keyed_texts(documents)
    signatures = materialize_and_clean_shuffle(_compute_signatures(keyed_texts, rules))
    nodes = materialize_and_clean_shuffle(_deduplicate_sets(signatures))
    links = _link_nodes(keyed_texts, signatures, nodes, rules)
    roots = find_component_roots(
        links.select(F.col("node").alias("high"), F.col("root").alias("low"))
    )
    node_links = lookup(
        nodes, links.groupBy("node").agg(F.sum("links").alias("links")), ["node"]
    )
    n_links = F.when(
        F.col("n_shingles") > 0, F.col("weight") - 1 + F.coalesce("links", F.lit(0))
    ).otherwise(0)
    components = lookup(node_links, roots, {"node": "high"}).withColumn(
        "component", F.coalesce("low", "node")
    )
    return signatures, components.select(
        "digest", "first", "component", n_links.alias("n_links")
    )


def _component_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("first").alias("leader"))


def jaccard_components(
    documents: DataFrame, rules: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard similarity threshold, and find the connected components.

    A set contains the distinct shingles of the whole `text`, with A-Z lowercased, as 64-bit hashes. A text shorter than
    the shingle size is one shingle. The result has one row per input row: `doc_id`, `n_shingles`, `component_id` (the
    smallest `doc_id` in the component) and `n_links` (the number of other rows it links with). No link is missed.

    A null text, or one without words, has an empty set and no links. Duplicate rows link with each other. Rows with a
    null or duplicate id are compared like any others; a component with only null ids has a null `component_id`.
    Other columns are ignored. Empty input produces an empty result.
    """
    signatures, components = _compute_components(documents, rules)
    labelled = lookup(
        signatures,
        lookup(components, _component_representatives(components), ["component"]),
        ["digest"],
    )
    return labelled.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, rules: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_components` component, preserving all columns."""
    _, components = _compute_components(documents, rules)
    rows = documents.select(F.struct("*").alias("row"), *document_key())
    representatives = rows.join(
        _component_representatives(components).select("leader.doc", "leader.version"),
        ["doc", "version"],
        "left_semi",
    )
    return representatives.dropDuplicates(["doc", "version"]).select("row.*")

"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution. Queries run against
every shard in blocks, and the top results from all shards are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.llm.arrays import changes, row_keys
from ruckmart.llm.batches import Batches, to_list_array
from ruckmart.llm.pruned_graph import NO_NODE, Graph, GraphConfig, build_graph
from ruckmart.llm.steps import materialize_and_clean_shuffle

_NODE_SCHEMA = (
    "shard int, dimensions int, node long, vec_ids array<long>, vector array<double>, edges array<int>, "
    "is_entry boolean"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector. Adding zero normalizes -0.0 to 0.0."""
    vector = F.transform(
        F.col("embedding").cast("array<double>"), lambda value: value + 0.0
    )
    df = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull()
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return df.where(is_finite & is_nonzero).withColumn("dimensions", F.size("vector"))


def _partition_count(df: DataFrame, partition_size: int) -> int:
    return max(-(-df.count() // partition_size), 1)


def _partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy().reshape(len(table), -1)


def _index_shard(table: pa.Table, config: GraphConfig, seed: int) -> pa.Table:
    """Build a shard's graph with one node per distinct vector, storing the sorted ids that share that vector."""
    vectors = _to_matrix(table, "vector")
    ids = table["vec_id"].to_numpy()
    _, first_indices, node_ids = np.unique(
        row_keys(vectors), return_index=True, return_inverse=True
    )
    order = np.lexsort([ids, node_ids])
    order = order[changes(node_ids[order], ids[order])]
    graph = build_graph(vectors[first_indices], config, seed)
    distinct_rows = table.take(first_indices)
    return pa.table(
        {
            "shard": distinct_rows["shard"],
            "dimensions": distinct_rows["dimensions"],
            "node": np.arange(len(first_indices)),
            "vec_ids": to_list_array(ids[order], np.bincount(node_ids[order])),
            "vector": distinct_rows["vector"],
            "edges": to_list_array(
                graph.edges.astype(np.int32).ravel(),
                [config.degree] * len(first_indices),
            ),
            "is_entry": np.isin(np.arange(len(first_indices)), graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    graph = Graph(
        _to_matrix(nodes, "vector"),
        _to_matrix(nodes, "edges"),
        np.flatnonzero(nodes["is_entry"].to_numpy()),
    )
    neighbours, squared_distances = graph.nearest(
        _to_matrix(queries, "vector"), beam_width
    )
    vec_ids = pc.list_slice(nodes["vec_ids"], 0, k + 1).to_pylist()
    results = []
    for query_id, node_ids, scores in zip(
        queries["vec_id"].to_pylist(), neighbours, np.sqrt(squared_distances)
    ):
        mask = (node_ids != NO_NODE) & (scores <= scores[k])
        ranked = sorted(
            (score, id_)
            for node, score in zip(node_ids[mask], scores[mask])
            for id_ in vec_ids[node]
        )
        matches = (
            {"query_id": query_id, "vec_id": id_, "score": score}
            for score, id_ in ranked
            if id_ != query_id
        )
        results += islice(matches, k)
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index whose nodes can be stored as a table and searched repeatedly.

    Inputs must have `vec_id` and `embedding`; other columns are ignored. A row is skipped if its id is null, or if its
    vector is null, empty, zero, or contains a null or non-finite value. Vectors of different dimensions are never
    neighbours. Duplicate rows count once. Different vectors with the same id are indexed separately, and share one
    result list when used as queries. Empty input produces an empty result.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        config: GraphConfig = GraphConfig(),
        shard_size: int = 8192,
        seed: int = 0,
    ) -> "GraphIndex":
        """Build the index, with one graph per shard of about `shard_size` vectors."""

        def index_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                table = pa.Table.from_batches(batch_list)
                for dim in table["dimensions"].unique():
                    yield from _index_shard(
                        table.filter(pc.field("dimensions") == dim), config, seed
                    ).to_batches()

        num_shards = _partition_count(vectors, shard_size)
        sharded = (
            _filter_valid_vectors(vectors)
            .withColumn("shard", _partition_id(num_shards))
            .repartitionById(num_shards, "shard")
        )
        return cls(
            materialize_and_clean_shuffle(
                sharded.mapInArrow(index_partition, _NODE_SCHEMA)
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int = 128,
        block_size: int = 8192,
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours for each query, excluding the query's own id.

        The result has `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact distance in double precision. Ties
        are broken by the smaller id. A larger `beam_width` improves recall.
        """

        def search_group(node_table: pa.Table, query_table: pa.Table) -> pa.Table:
            return _search_shard(node_table, query_table, k, max(beam_width, k + 1))

        num_blocks = _partition_count(queries, block_size)
        query_blocks = (
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("block", _partition_id(num_blocks))
        )
        query_blocks = query_blocks.withColumn(
            "shard", _explode_partition_ids(self.shards)
        )
        keys = ["shard", "block", "dimensions"]
        cogrouped = (
            self.nodes.withColumn("block", _explode_partition_ids(num_blocks))
            .groupBy(keys)
            .cogroup(query_blocks.groupBy(keys))
        )
        results = cogrouped.applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )

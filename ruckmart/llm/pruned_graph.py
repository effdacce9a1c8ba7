"""Build and search the nearest-neighbour graph of one shard (Vamana; Subramanya et al., NeurIPS 2019).

All functions are vectorized over nodes or queries, one per matrix row. Node lists are padded with `NO_NODE`, and
distances are squared.
"""

from dataclasses import dataclass

import numpy as np

from ruckmart.llm.arrays import segment_ids, concat_ranges, find_runs

NO_NODE = -1
_ENTRY_POINTS = 32
# Vector matrices are processed in chunks of about this many elements.
_CHUNK_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class GraphConfig:
    """Maximum out-degree, beam width for finding candidate edges, and pruning relaxation factor (1 is strict)."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences).clip(
        max=np.finfo(float).max
    )


def _chunk_slices(num_rows: int, elements_per_row: int) -> list[slice]:
    chunk_size = int(np.clip(_CHUNK_ELEMENTS // elements_per_row, 1, 256))
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


@dataclass
class Graph:
    """A directed graph of distinct vectors, with adjacency lists and search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam_width` approximate nearest neighbours, nearest first, and their distances."""
        chunks = _chunk_slices(len(queries), self.edges.shape[1] * queries.shape[1])
        nodes, distances, _ = zip(
            *(self.search(queries[chunk], beam_width) for chunk in chunks)
        )
        return np.concatenate(nodes), np.concatenate(distances)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a beam search for each query and return the beams, their distances and the expanded nodes.

        Each step expands the nearest open node in the beam, until no open nodes remain.
        """
        num_queries = len(queries)
        seen = np.zeros((num_queries, len(self.vectors) + 1), bool)
        seen[:, NO_NODE] = True
        beam = np.full((num_queries, beam_width), NO_NODE)
        distances = np.full((num_queries, beam_width), np.inf)
        is_open = np.zeros((num_queries, beam_width), bool)
        expanded = []
        active = np.arange(num_queries)
        candidates = np.tile(self.entries, (num_queries, 1))
        while len(active):
            is_new = ~seen[active[:, None], candidates]
            query_ids = active[np.nonzero(is_new)[0]]
            nodes = candidates[is_new]
            seen[query_ids, nodes] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = _squared_norms(
                self.vectors[nodes] - queries[query_ids]
            )
            top_indices = np.argsort(
                np.hstack([distances[active], candidate_distances]),
                axis=1,
                kind="stable",
            )[:, :beam_width]
            top_indices += np.arange(len(active))[:, None] * (
                beam_width + candidates.shape[1]
            )
            for current, incoming in (
                (beam, candidates),
                (distances, candidate_distances),
                (is_open, is_new),
            ):
                current[active] = np.hstack([current[active], incoming]).take(
                    top_indices
                )

            active = active[is_open[active].any(axis=1)]
            positions = is_open[active].argmax(axis=1)
            is_open[active, positions] = False
            expanded.append(np.full(num_queries, NO_NODE))
            expanded[-1][active] = beam[active, positions]
            candidates = self.edges[beam[active, positions]]
        return beam, distances, np.column_stack(expanded)


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours from its distinct candidates, nearest first.

    The first pass skips a candidate if it is closer to an already selected neighbour than to the node. The second
    fills the remaining slots, skipping only candidates that are `alpha` times closer to a selected neighbour. This
    prioritizes long-range edges, so a dense cluster can't use up all of a node's edges.
    """
    neighbours = np.full((len(nodes), config.degree), NO_NODE)
    for chunk in _chunk_slices(
        len(nodes), candidates.shape[1] * max(candidates.shape[1], vectors.shape[1])
    ):
        chunk_candidates = candidates[chunk]
        offsets = vectors[chunk_candidates] - vectors[nodes[chunk], None]
        dist_to_node = _squared_norms(offsets)
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        dist_to_selected = np.where(chunk_candidates == NO_NODE, -np.inf, np.inf)
        degrees = np.zeros(len(chunk_candidates), int)
        for relaxation in (1, config.alpha**2):
            while True:
                is_eligible = relaxation * dist_to_selected > dist_to_node
                rows = np.flatnonzero(
                    is_eligible.any(axis=1) & (degrees < config.degree)
                )
                if not len(rows):
                    break
                nearest = np.where(
                    is_eligible[rows], dist_to_node[rows], np.inf
                ).argmin(axis=1)
                neighbours[chunk][rows, degrees[rows]] = chunk_candidates[rows, nearest]
                degrees[rows] += 1
                dist_to_nearest = (
                    dist_to_node[rows]
                    + dist_to_node[rows, nearest, None]
                    - 2 * dot_products[rows, nearest]
                )
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], dist_to_nearest
                )
                dist_to_selected[rows, nearest] = -np.inf
    return neighbours


def _add_reverse_edges(graph: Graph, nodes: np.ndarray, config: GraphConfig) -> None:
    """Add edges back to newly inserted nodes from their neighbours, and prune adjacency lists that overflow."""
    rows, positions = np.nonzero(graph.edges[nodes] != NO_NODE)
    sources = graph.edges[nodes[rows], positions]
    order = np.argsort(sources, kind="stable")
    run_starts, counts = find_runs(sources[order])
    sources = sources[order][run_starts]
    capacity = graph.edges.shape[1]
    degrees = (graph.edges[sources] != NO_NODE).sum(axis=1)
    adjacency = np.hstack(
        [graph.edges[sources], np.full((len(sources), counts.max()), NO_NODE)]
    )
    adjacency[segment_ids(counts), concat_ranges(degrees, counts)] = nodes[rows[order]]
    overflows = degrees + counts > capacity
    adjacency[overflows, : config.degree] = robust_prune(
        graph.vectors, sources[overflows], adjacency[overflows], config
    )
    adjacency[overflows, config.degree :] = NO_NODE
    graph.edges[sources] = adjacency[:, :capacity]


def _extend_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return the entry points, extended until every node is reachable."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE] = True
    frontier = entry_points
    while not visited.all():
        if not len(frontier):
            frontier = np.array([visited.argmin()])
            entry_points = np.concatenate([entry_points, frontier])
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return entry_points


def build_graph(vectors: np.ndarray, config: GraphConfig, seed: int) -> Graph:
    """Build a graph of distinct vectors, starting with the one nearest the centroid.

    The rest are inserted in random order, in batches that double in size up to a limit.
    """
    order = np.random.default_rng(seed).permutation(len(vectors))
    medoid = _squared_norms(vectors - vectors.mean(axis=0)).argmin()
    order = np.concatenate([[medoid], order[order != medoid]])
    # 50% extra capacity lets a node accumulate several edges between pruning passes.
    graph = Graph(
        vectors, np.full((len(vectors), config.degree * 3 // 2), NO_NODE), order[:1]
    )
    max_batch_size = _chunk_slices(1, graph.edges.shape[1] * vectors.shape[1])[0].stop
    num_inserted = 1
    while len(
        nodes := order[num_inserted : num_inserted + min(num_inserted, max_batch_size)]
    ):
        *_, visited = graph.search(vectors[nodes], config.build_beam)
        graph.edges[nodes, : config.degree] = robust_prune(
            vectors, nodes, visited, config
        )
        _add_reverse_edges(graph, nodes, config)
        num_inserted += len(nodes)
        graph.entries = order[: min(num_inserted, _ENTRY_POINTS)]
    edges = graph.edges[:, : config.degree].copy()
    nodes_to_prune = np.flatnonzero(
        (graph.edges[:, config.degree :] != NO_NODE).any(axis=1)
    )
    edges[nodes_to_prune] = robust_prune(
        vectors, nodes_to_prune, graph.edges[nodes_to_prune], config
    )
    return Graph(vectors, edges, _extend_entry_points(edges, graph.entries))

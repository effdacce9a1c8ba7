"""Allocate source quotas across membership patterns by solving a minimum-cost flow problem.

A pattern is the set of sources that a document belongs to. Flow runs from patterns to their sources' quotas. A pattern
can supply a multiple of its size, but at a stepwise increasing cost, so that repeats are spread evenly and no document
is repeated while unused documents could fill the quota.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping

# Number of cost increments per pass over a pattern's documents. Quotas are filled in the same number of rounds, so
# that sources competing for too few documents share the shortfall proportionally.
STEPS = 16

Source = Hashable
Pattern = tuple[Source, ...]


def allocate_capped_targets(
    weights: Mapping[Source, float], limits: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at its limit and redistributing the excess."""
    targets = dict.fromkeys(weights, 0.0)
    sources = sorted(
        (source for source in weights if weights[source] > 0),
        key=lambda s: limits[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in sources)
    for source in sources:
        targets[source] = float(
            min(
                limits[source],
                budget * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


class _MinCostFlowNetwork:
    """Successive shortest path solver. Only supply edges have a cost, so shortest paths end at the cheapest patterns."""

    def __init__(self, sizes: Mapping[Pattern, int], max_repeats: int) -> None:
        self.sizes = sizes
        self.top_step = max_repeats * STEPS
        self.flows = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self.patterns_of = defaultdict(list)
        for pattern in filter(sizes.get, sizes):
            for source in pattern:
                self.patterns_of[source].append(pattern)

    def _next_step(self, pattern: Pattern) -> tuple[int, int]:
        """Return a pattern's marginal cost and its remaining capacity at that cost."""
        used = sum(self.flows[pattern].values())
        size = self.sizes[pattern]
        step = used * STEPS // size
        return step, -(-(step + 1) * size // STEPS) - used

    def _paths(
        self, source: Source
    ) -> dict[Pattern, list[tuple[Pattern, Source, int]]]:
        """Return an augmenting path to `source` from each reachable pattern, as forward (1) and reverse (-1) edges.

        A source reaches its own patterns, plus those of any source whose flow from a reachable pattern can be rerouted.
        """
        paths = {}
        queue = [(source, [])]
        visited = {source}
        for current, path in queue:
            for pattern in self.patterns_of[current]:
                if pattern not in paths:
                    paths[pattern] = [*path, (pattern, current, 1)]
                    neighbours = [
                        node
                        for node, flow in self.flows[pattern].items()
                        if flow and node not in visited
                    ]
                    visited.update(neighbours)
                    queue += [
                        (node, [*paths[pattern], (pattern, node, -1)])
                        for node in neighbours
                    ]
        return paths

    def supply(self, source: Source, demand: int) -> None:
        while demand:
            paths = self._paths(source)
            steps = {pattern: self._next_step(pattern) for pattern in paths}
            min_cost = min((cost for cost, _ in steps.values()), default=self.top_step)
            if min_cost == self.top_step:
                return
            for pattern in (
                pattern for pattern in paths if steps[pattern][0] == min_cost
            ):
                reverse_capacities = (
                    self.flows[p][s] for p, s, sign in paths[pattern] if sign < 0
                )
                amount = min(demand, steps[pattern][1], *reverse_capacities)
                for edge_pattern, edge_source, sign in paths[pattern]:
                    self.flows[edge_pattern][edge_source] += sign * amount
                demand -= amount


def allocate_quotas(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Return each pattern's allocation to its sources, filling as much of the quotas as possible at minimum cost."""
    network = _MinCostFlowNetwork(sizes, max_repeats)
    for step in range(STEPS):
        for source, quota in quotas.items():
            network.supply(source, quota * (step + 1) // STEPS - quota * step // STEPS)
    return network.flows

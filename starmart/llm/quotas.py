"""Quota allocation for a data mix: each source's target size, and which documents supply it.

Operates on one total per membership *pattern*, the set of sources that a document belongs to.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourceSet = tuple[Source, ...]

# Number of times the cost of a pattern's words increases within each epoch.
STEPS_PER_EPOCH = 16


def source_sizes(pattern_sizes: Mapping[SourceSet, int]) -> dict[Source, int]:
    """Return each source's size, with sources in code point order and null last.

    A shared document counts towards every source it belongs to.
    """
    sizes: Counter[Source] = Counter()
    for pattern, size in pattern_sizes.items():
        sizes.update(dict.fromkeys(pattern, size))
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source))
    }


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Split the budget by weight, redistributing any excess over a source's cap to the others, also by weight."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(caps, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        share = min(
            remaining_budget * positive_weights[source] / remaining_weight, caps[source]
        )
        targets[source] = float(share)
        remaining_budget = remaining_budget - share
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def allocate_words(
    pattern_sizes: Mapping[SourceSet, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[SourceSet, dict[Source, int]]:
    """Return how many words each pattern supplies to each of its sources, using min-cost max-flow.

    A pattern supplies up to ``max_epochs`` times its size, through parallel arcs whose cost increases
    as its words are reused. All other arcs have zero cost, so the shortest augmenting paths use the
    cheapest supply arcs with residual capacity, and the arcs can be added in order of cost.
    The resulting flow is optimal for any convex repetition cost with these steps.
    """
    network = _ResidualNetwork(quotas)
    supplied = dict.fromkeys(pattern_sizes, 0)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern in list(supplied):
            residual_capacity = (
                pattern_sizes[pattern] * step // STEPS_PER_EPOCH - supplied[pattern]
            )
            while residual_capacity and (
                flow := network.augment(pattern, residual_capacity)
            ):
                supplied[pattern] += flow
                residual_capacity -= flow
            if residual_capacity:
                del supplied[pattern]
    return {
        pattern: {
            source: num_words
            for source in pattern
            if (num_words := network.inflow[source].get(pattern))
        }
        for pattern in pattern_sizes
    }


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.inflow: dict[Source, Counter[SourceSet]] = defaultdict(Counter)
        self._unmet = Counter(quotas)
        # Sources with no path to an unmet quota; later augmentations never create one.
        self._closed: set[Source] = set()

    def augment(self, start: SourceSet, max_words: int) -> int:
        """Push up to ``max_words`` words along one augmenting path to an unmet quota, and return the amount."""
        path = self._shortest_path(start)
        if not path:
            return 0
        reverse_arcs = [
            (pattern, source) for (pattern, _), (_, source) in zip(path, path[1:])
        ]
        flow = min(
            max_words,
            self._unmet[path[0][1]],
            *(self.inflow[source][pattern] for pattern, source in reverse_arcs),
        )
        self._unmet[path[0][1]] -= flow
        for pattern, source in path:
            self.inflow[source][pattern] += flow
        for pattern, source in reverse_arcs:
            self.inflow[source][pattern] -= flow
        return flow

    def _shortest_path(self, start: SourceSet) -> tuple[tuple[SourceSet, Source], ...]:
        """Return the forward arcs of a shortest augmenting path, last to first, or ``()`` if there is no path."""
        queue = deque([(start, ())])
        visited_patterns = {start}
        visited_sources = set()
        while queue:
            pattern, path = queue.popleft()
            if unmet := [source for source in pattern if self._unmet[source]]:
                return (pattern, max(unmet, key=self._unmet.get)), *path
            for source in pattern:
                if source not in visited_sources and source not in self._closed:
                    visited_sources.add(source)
                    suppliers = [
                        supplier
                        for supplier, flow in self.inflow[source].items()
                        if flow and supplier not in visited_patterns
                    ]
                    visited_patterns.update(suppliers)
                    queue.extend(
                        (supplier, ((pattern, source), *path)) for supplier in suppliers
                    )
        self._closed |= visited_sources
        return ()

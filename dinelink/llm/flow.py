"""Min-cost flow allocation of words from document membership patterns to source quotas.

    start --(convex cost)--> membership pattern --> each source in the pattern --(quota)--> end

The convex cost is modeled as parallel arcs of increasing cost, one per additional fraction of a pass over the
pattern's documents. All other arcs have zero cost, so any augmenting path that starts with the cheapest unsaturated
arc is a shortest path. The successive shortest path algorithm therefore reduces to adding capacity level by level.
"""

from collections import deque
from collections.abc import Hashable, Mapping, Sequence

STEPS_PER_PASS = 16


def allocate_quotas(
    patterns: Sequence[Sequence[Hashable]],
    sizes: Sequence[int],
    quotas: Mapping[Hashable, int],
    max_repeats: int,
) -> list[dict[Hashable, int]]:
    """Return the number of words each pattern contributes to each of its sources.

    Quotas are filled as far as `max_repeats` passes over each pattern allow, with minimal repetition.
    """
    network = _FlowNetwork(patterns, quotas)
    active_patterns = list(range(len(patterns)))
    for level in range(1, max_repeats * STEPS_PER_PASS + 1):
        active_patterns = [
            index
            for index in active_patterns
            if network.fill(index, sizes[index] * level // STEPS_PER_PASS)
        ]
    return network.flows


class _FlowNetwork:
    def __init__(
        self, patterns: Sequence[Sequence[Hashable]], quotas: Mapping[Hashable, int]
    ):
        self.flows = [dict.fromkeys(pattern, 0) for pattern in patterns]
        self._members: dict[Hashable, list[int]] = {}
        for index, pattern in enumerate(patterns):
            for source in pattern:
                self._members.setdefault(source, []).append(index)
        self._room = {source: quotas.get(source, 0) for source in self._members}
        self._cut_off: set[Hashable] = set()

    def fill(self, pattern: int, capacity: int) -> bool:
        """Augment the pattern's flow to `capacity` words. Return False if it is blocked, which is permanent."""
        while residual := capacity - sum(self.flows[pattern].values()):
            path = self._path_from(pattern)
            if not path:
                return False
            last_source = path[-1][1]
            reverse_arcs = [
                (node, source) for (_, source), (node, _) in zip(path, path[1:])
            ]
            delta = min(
                residual,
                self._room[last_source],
                *(self.flows[node][source] for node, source in reverse_arcs),
            )
            for node, source in path:
                self.flows[node][source] += delta
            for node, source in reverse_arcs:
                self.flows[node][source] -= delta
            self._room[last_source] -= delta
        return True

    def _path_from(self, pattern: int) -> list[tuple[int, Hashable]]:
        """Return the (pattern, source) arcs of a residual path to a source with unfilled quota, or [] if none."""
        paths = {
            source: [(pattern, source)]
            for source in self.flows[pattern]
            if source not in self._cut_off
        }
        queue = deque(paths)
        while queue:
            if any(self._room[found := source] for source in queue):
                return paths[found]
            saturated_source = queue.popleft()
            for node in self._members[saturated_source]:
                if self.flows[node][saturated_source]:
                    for source in self.flows[node]:
                        if source not in paths and source not in self._cut_off:
                            paths[source] = [*paths[saturated_source], (node, source)]
                            queue.append(source)
        self._cut_off.update(paths)
        return []

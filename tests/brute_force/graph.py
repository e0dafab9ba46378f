"""Reference graph algorithms using in-memory adjacency lists."""

from collections import Counter
from collections.abc import Collection, Iterable
from itertools import count


class Graph:
    def __init__(self, ids: Iterable[int], links: Iterable[tuple[int, int]]):
        self.sources = {vertex: [] for vertex in ids}
        self.edges = [
            (a, b) for a, b in links if a in self.sources and b in self.sources
        ]
        self.out_degree = Counter(source for source, _ in self.edges)
        for source, target in self.edges:
            self.sources[target].append(source)

    def inflow(self, ranks: dict[int, float], vertex: int) -> float:
        return sum(
            ranks[source] / self.out_degree[source] for source in self.sources[vertex]
        )

    def power_ranks(
        self, seeds: Collection[int] = (), damping=0.85, tolerance=1e-6, limit=100
    ) -> tuple[dict[int, float], list[float]]:
        seeds = seeds or self.sources
        ranks = teleport = {
            vertex: (vertex in seeds) / len(seeds) for vertex in self.sources
        }
        residuals = []
        while len(residuals) < limit:
            dangling_mass = sum(
                rank for vertex, rank in ranks.items() if not self.out_degree[vertex]
            )
            teleport_mass = 1 - damping + damping * dangling_mass
            new_ranks = {
                v: damping * self.inflow(ranks, v) + teleport_mass * teleport[v]
                for v in ranks
            }
            residuals.append(
                sum(abs(new_ranks[vertex] - ranks[vertex]) for vertex in ranks)
            )
            if residuals[-1] < tolerance:
                break
            ranks = new_ranks
        return ranks, residuals

    def halting_ranks(self) -> dict[int, float]:
        ranks, active = dict.fromkeys(self.sources, 0.15), set(self.sources)
        for _ in range(29):
            new_ranks = {
                vertex: 0.15 + 0.85 * self.inflow(ranks, vertex) for vertex in active
            }
            active = {
                vertex
                for vertex in active
                if abs(new_ranks[vertex] - ranks[vertex]) >= 1e-4
            }
            ranks |= new_ranks
        total = sum(ranks.values())
        return {vertex: rank / total for vertex, rank in ranks.items()}

    def settle(self, values: dict, update_fn) -> tuple[dict, dict[int, int]]:
        """Iterate to a fixed point and return the values and the step when each last changed."""
        changed_at = dict.fromkeys(values, 0)
        for step in count(1):
            updates = {
                v: new for v in values if (new := update_fn(values, v)) != values[v]
            }
            if not updates:
                return values, changed_at
            values, changed_at = values | updates, changed_at | dict.fromkeys(
                updates, step
            )

    def min_labels(self) -> list[tuple]:
        labels, steps = self.settle(
            {vertex: vertex for vertex in self.sources},
            lambda labels, vertex: min(
                labels[v] for v in [vertex, *self.sources[vertex]]
            ),
        )
        return [(vertex, labels[vertex], steps[vertex]) for vertex in labels]

    def components(self) -> list[tuple]:
        labels = Graph(
            self.sources, self.edges + [(b, a) for a, b in self.edges]
        ).min_labels()
        sizes = Counter(label for _, label, _ in labels)
        return [(vertex, label, sizes[label]) for vertex, label, _ in labels]

    def distances(self, seeds: Collection[int]) -> list[tuple]:
        def find_nearest_seed(paths: dict, vertex: int) -> tuple | None:
            candidates = [
                (paths[s][0] + 1, paths[s][1]) for s in self.sources[vertex] if paths[s]
            ]
            return paths[vertex] or min(candidates, default=None)

        paths, _ = self.settle(
            {v: (0, v) if v in seeds else None for v in self.sources}, find_nearest_seed
        )
        return [(vertex, *(path or (None, None))) for vertex, path in paths.items()]

    def likeliest_paths(self, seeds: Collection[int]) -> dict[int, float]:
        def get_max_probability(probs: dict, vertex: int) -> float:
            candidates = [
                probs[s] * 0.85 / self.out_degree[s] for s in self.sources[vertex]
            ]
            return max([probs[vertex], *candidates])

        return self.settle(
            {v: float(v in seeds) for v in self.sources}, get_max_probability
        )[0]

    def cocitations(self, k: int = 5) -> list[tuple]:
        in_links = {vertex: set(sources) for vertex, sources in self.sources.items()}
        rows = []
        for a in in_links:
            top_k = sorted(
                (-len(in_links[a] & in_links[b]), b) for b in in_links if b != a
            )[:k]
            rows += [
                (a, rank, b, -neg_count)
                for rank, (neg_count, b) in enumerate(top_k, 1)
                if neg_count
            ]
        return rows

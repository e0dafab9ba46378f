"""A double-array trie over the paths of one shard (Aoe, IEEE Trans. Software Eng. 1989).

Each node is identified by its array slot. Its child for ``symbol`` is ``base[node] + symbol``,
provided that ``check[child] == node``. Construction and traversal are vectorised across all paths,
one level at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ROOT, FREE = 0, -1
BASES_PER_ATTEMPT = 64


class DoubleArray(NamedTuple):
    base: np.ndarray
    check: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "DoubleArray":
        """Build a trie from the paths delimited by ``offsets``. Symbols are dense 0-based ids."""
        parents, labels = _edges(symbols, offsets)
        slots = _assign_slots(parents, labels)
        base = np.zeros(slots.max() + 1, np.int64)
        check = np.full(slots.max() + 1, FREE)
        base[slots[parents]] = slots[1:] - labels
        check[slots[1:]] = slots[parents]
        return cls(base, check)

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the given symbol, or -1 if there is no such transition."""
        children = self.base[nodes] + symbols
        in_bounds = (children >= 0) & (children < len(self.check))
        return np.where(
            in_bounds & (self.check.take(children, mode="clip") == nodes), children, -1
        )

    def walk(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the node reached after each symbol. All paths must exist in the trie."""
        path_nodes = np.empty(len(symbols), np.int64)
        nodes = np.full(len(offsets) - 1, ROOT)
        for indices in iter_level_indices(offsets):
            path_nodes[indices] = nodes = self.step(
                nodes[: len(indices)], symbols[indices]
            )
        return path_nodes


def iter_level_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of the symbols at each depth, ordered by descending path length."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    depths = np.arange(lengths.max(initial=0))
    for depth, num_active in enumerate(
        np.searchsorted(-lengths[order], -depths).tolist()
    ):
        yield starts[:num_active] + depth


def _edges(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and symbol of each non-root node, with siblings contiguous and sorted."""
    alphabet_size = int(symbols.max(initial=0)) + 1
    edges, num_nodes = [np.empty(0, np.int64)], 1
    nodes = np.full(len(offsets) - 1, ROOT)
    for indices in iter_level_indices(offsets):
        edge_keys = nodes[: len(indices)] * alphabet_size + symbols[indices]
        unique_keys, inverse = np.unique(edge_keys, return_inverse=True)
        edges.append(unique_keys)
        nodes = num_nodes + inverse
        num_nodes = num_nodes + len(unique_keys)
    return np.divmod(np.concatenate(edges), alphabet_size)


def _assign_slots(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign each node a slot, placing sibling groups first and single children in the gaps."""
    slots = np.append(ROOT, np.full(len(labels), FREE))
    is_occupied = np.append(True, np.zeros(len(labels), bool))
    _, group_starts, group_sizes = np.unique(
        parents, return_index=True, return_counts=True
    )
    search_start = 1
    for start, size in zip(
        group_starts[group_sizes > 1].tolist(), group_sizes[group_sizes > 1].tolist()
    ):
        label_offsets = labels[start : start + size] - labels[start]
        while True:
            candidates = (
                search_start + np.arange(BASES_PER_ATTEMPT)[:, None] + label_offsets
            )
            if candidates[-1, -1] >= len(is_occupied):
                is_occupied = np.pad(is_occupied, (0, candidates[-1, -1]))
            if (fits := ~is_occupied[candidates].any(axis=1)).any():
                break
            search_start += BASES_PER_ATTEMPT
        slots[1 + start : 1 + start + size] = group_slots = candidates[fits.argmax()]
        is_occupied[group_slots] = True
    is_unassigned = slots == FREE
    slots[is_unassigned] = np.flatnonzero(~is_occupied)[
        : np.count_nonzero(is_unassigned)
    ]
    return slots

"""Task-local part of the Gray-order index: a search tree over one block of codes.

Adjacent codes in Gray order differ in few bits, so consecutive codes share a long masked pattern.
Each node stores only the shared bits not already covered by its parent. A search accumulates the
Hamming distance as it descends and prunes a subtree once the maximum distance is exceeded
(Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", 2015).
"""

from collections.abc import Iterable, Iterator

import numpy as np

FANOUT = 4

# Maximum number of (probe, node) pairs expanded at once; the rest stay on the stack.
_FRONTIER = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]


class GrayIndex:
    """A tree over one or more uint64 codes, which must be sorted by Gray rank."""

    def __init__(self, codes: np.ndarray):
        ones, zeros = codes, ~codes
        self.levels: list[Pairs] = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FANOUT)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(b, starts) for b in (ones, zeros)
            )
            parent_mask = np.repeat(parent_ones | parent_zeros, FANOUT)[: len(ones)]
            self.levels.insert(0, (ones, (ones | zeros) & ~parent_mask))
            ones, zeros = parent_ones, parent_zeros
        self.levels.insert(0, (ones, ones | zeros))

    def search(
        self, probes: np.ndarray, max_distance: int, fixed_mask: int = 0
    ) -> Iterator[Pairs]:
        """Yield (probe, code) indices within ``max_distance`` that match on ``fixed_mask`` bits."""
        root_nodes = np.zeros(len(probes), np.int64)
        stack = [(0, np.arange(len(probes)), root_nodes, root_nodes.astype(np.uint8))]
        while stack:
            depth, probe, node, distance = stack.pop()
            if len(probe) > _FRONTIER:
                halves = zip(
                    *(np.array_split(column, 2) for column in (probe, node, distance))
                )
                stack.extend((depth, *half) for half in halves)
                continue
            bits, mask = self.levels[depth]
            diff_bits = (probes[probe] ^ bits[node]) & mask[node]
            distance = distance + np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (
                diff_bits & np.uint64(fixed_mask) == 0
            )
            probe, node, distance = probe[is_match], node[is_match], distance[is_match]
            if depth + 1 == len(self.levels):
                yield probe, node
                continue
            children = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            valid = np.flatnonzero(children < len(self.levels[depth + 1][0]))
            parents = valid // FANOUT
            stack.append(
                (depth + 1, probe[parents], children[valid], distance[parents])
            )


def find_connected_components(size: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node index in its connected component."""
    parents = np.arange(size)
    for edge_batch in edges:
        pairs = np.stack(edge_batch)
        while pairs.size:
            roots = _find_roots(parents, pairs)
            pairs = roots[:, roots[0] != roots[1]]
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
    return _find_roots(parents, np.arange(size))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path compression in place."""
    roots = parents[nodes]
    while not np.array_equal(roots, ancestors := parents[roots]):
        parents[nodes] = roots = ancestors
    return roots

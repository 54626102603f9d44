"""Deep-shallow suffix sorting of the buckets within a single task.

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied are then
sorted with blind tries, which inspect only the bits where suffixes branch and compare each
suffix in full just once. A group too large for a trie is partitioned further until it is small
enough (Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm",
2004). Each step is vectorized across all groups, so it takes only a few NumPy operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

SHALLOW_DEPTH = 16
TRIE_LEAVES = 32

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of each bucket by their first ``depth`` bytes.

    ``suffixes`` are positions in ``data``, each with at least ``depth`` bytes remaining, and
    ``bucket_offsets`` index into ``suffixes``. Returns the suffix array, as indices into
    ``suffixes``, and a mask of the entries that share all ``depth`` bytes with the previous entry.
    """
    order = np.arange(len(suffixes))
    is_tied = np.zeros(len(suffixes), bool)
    starts, sizes = _quicksort(data, suffixes, bucket_offsets, depth, order, is_tied)
    if len(starts):
        positions = concat_ranges(starts, sizes)
        group_offsets = lengths_to_offsets(sizes)
        tries = _BlindTries(
            data, suffixes[order[positions]] + SHALLOW_DEPTH, group_offsets, depth
        )
        leaf_keys = tries.leaf_order()
        sort_indices = np.argsort(leaf_keys, kind="stable")
        order[positions] = order[positions][sort_indices]
        is_tied[positions[1:]] = np.diff(leaf_keys[sort_indices]) == 0
    return order, is_tied


def _quicksort(
    data: np.ndarray,
    suffixes: np.ndarray,
    bucket_offsets: np.ndarray,
    depth: int,
    order: np.ndarray,
    is_tied: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Partition ``order`` in place and return the starts and sizes of groups that need a trie."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    rng = np.random.default_rng(0)
    starts = bucket_offsets[:-1]
    sizes = np.diff(bucket_offsets)
    prefix_lengths = np.zeros_like(sizes)
    deep_groups = []
    while True:
        all_equal = (sizes > 1) & (prefix_lengths >= depth)
        is_tied[concat_ranges(starts[all_equal] + 1, sizes[all_equal] - 1)] = True
        is_unsorted = (sizes > 1) & ~all_equal
        is_deep = (
            is_unsorted & (prefix_lengths >= SHALLOW_DEPTH) & (sizes <= TRIE_LEAVES)
        )
        deep_groups.append((starts[is_deep], sizes[is_deep]))
        active = np.flatnonzero(is_unsorted & ~is_deep)
        if not len(active):
            return tuple(np.concatenate(column) for column in zip(*deep_groups))
        starts = starts[active]
        sizes = sizes[active]
        prefix_lengths = prefix_lengths[active]

        suffix_ids = order[concat_ranges(starts, sizes)]
        key_offsets = lengths_to_offsets(sizes)[:-1]
        keys = words[suffixes[suffix_ids] + np.repeat(prefix_lengths, sizes)]
        if (excess_bytes := np.maximum(prefix_lengths + _KEY_BYTES - depth, 0)).any():
            keys >>= np.repeat(8 * excess_bytes.astype(np.uint64), sizes)
        pivots = np.repeat(keys[key_offsets + rng.integers(1 << 31) % sizes], sizes)
        partitions = []
        for mask, matched_bytes in (
            (keys < pivots, 0),
            (keys == pivots, _KEY_BYTES),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, key_offsets, dtype=np.int64)
            order[concat_ranges(starts, counts)] = suffix_ids[np.flatnonzero(mask)]
            partitions.append((starts, counts, prefix_lengths + matched_bytes))
            starts = starts + counts
        starts, sizes, prefix_lengths = (
            np.concatenate(column) for column in zip(*partitions)
        )


class _BlindTries:
    """One binary Patricia trie per group of strings, keyed on the bytes past the shallow depth.

    Inserting string ``i`` adds internal node ``i``, which tests ``bit[i]`` and has its children
    in ``links[2 * i]`` and ``links[2 * i + 1]``. The leaf of string ``i`` is encoded as ``~i``.
    Root links are stored at the end of ``links``.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        group_offsets: np.ndarray,
        depth: int,
    ):
        self.data, self.starts = data, starts
        self.strings = sliding_window_view(data, depth - SHALLOW_DEPTH)
        self.root_links = 2 * len(starts) + offsets_to_row_indices(group_offsets)
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_offsets[:-1]]
        )
        self.bit = np.zeros(len(starts), np.int64)
        string_ids = group_offsets[:-1] + 1
        ends = group_offsets[1:]
        while len(string_ids):
            self._insert(string_ids)
            has_next = string_ids + 1 < ends
            string_ids = string_ids[has_next] + 1
            ends = ends[has_next]

    def leaf_order(self) -> np.ndarray:
        """Return an integer sort key per string, encoding its trie and root-to-leaf path."""
        paths = self.root_links << TRIE_LEAVES
        string_ids = np.arange(len(paths))
        nodes = self.links[self.root_links]
        for level in reversed(range(TRIE_LEAVES)):
            internal = np.flatnonzero(nodes >= 0)
            string_ids = string_ids[internal]
            nodes = nodes[internal]
            branches = self._bits(string_ids, self.bit[nodes])
            paths[string_ids] |= branches << level
            nodes = self.links[2 * nodes + branches]
        return paths

    def _insert(self, string_ids: np.ndarray) -> None:
        """Insert the given strings, at most one per trie. Duplicates share the existing leaf."""
        no_limit = np.full(len(string_ids), 8 * self.strings.shape[1])
        nearest_ids = ~self.links[self._descend(string_ids, no_limit)]
        differences = (
            self.strings[self.starts[string_ids]]
            ^ self.strings[self.starts[nearest_ids]]
        )
        byte_index = (differences != 0).argmax(axis=1)
        diff_byte = differences[np.arange(len(string_ids)), byte_index]
        string_ids = string_ids[diff_byte != 0]
        crit_bits = (8 * byte_index + _LEADING_ZEROS[diff_byte])[diff_byte != 0]

        link = self._descend(string_ids, crit_bits)
        branches = self._bits(string_ids, crit_bits)
        self.bit[string_ids] = crit_bits
        self.links[2 * string_ids + branches] = ~string_ids
        self.links[2 * string_ids + 1 - branches] = self.links[link]
        self.links[link] = string_ids

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return each string's first link to a leaf or to a node at or past its bit limit."""
        link = self.root_links[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.links[link[active]]
            internal = np.flatnonzero(
                (nodes >= 0) & (self.bit[nodes] < bit_limits[active])
            )
            active, nodes = active[internal], nodes[internal]
            link[active] = 2 * nodes + self._bits(string_ids[active], self.bit[nodes])
        return link

    def _bits(self, string_ids: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[string_ids] + (bit_indices >> 3)]
            >> (7 - (bit_indices & 7))
        ) & 1

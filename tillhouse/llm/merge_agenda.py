"""The merge agenda (priority queue) of a SentencePiece BPE model, with seeded dropout.

The agenda holds every pair of adjacent symbols that forms a piece. The highest-scoring pair
(leftmost on ties) is popped and merged, and the resulting new pairs are pushed. With dropout
(Provilkov et al., "BPE-Dropout", 2020), a popped pair is permanently skipped if the hash of its
document key, position and piece id falls below the dropout rate.

A merge cannot span two characters that are never adjacent in any piece, so a text splits into
*units*, mostly words, with independent agendas. All units in a batch are processed together with
vectorized numpy operations. That takes one step per merge, so unusually long units fall back to a
heap; both implementations produce the same pieces.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import splitmix64_mix

ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
TOMBSTONE = -1
NO_CANDIDATE = 1 << 62

# Units are bucketed by length using these upper bounds, then merged in batches of limited size.
_BATCH_WIDTHS = (2, 4, 6, 8, 12, 16, 48)
_UNITS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from a pair of pieces to its merge candidate.

    ``pairs`` holds ``left << ID_BITS | right``. ``offers`` holds candidates packed as
    ``rank << 32 | piece``, so the smallest has the highest priority. The bits in between are
    reserved for the pair's position in its unit. A trailing ``NO_CANDIDATE`` sentinel is returned
    for pairs that are not in the table.
    """

    pairs: pd.Index
    offers: np.ndarray

    def offered(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.offers[self.pairs.get_indexer((left << ID_BITS) | right)]

    def offer(self, left: int, right: int) -> int:
        pair = (left << ID_BITS) | right
        return (
            int(self.offers[self.pairs.get_loc(pair)])
            if pair in self.pairs
            else NO_CANDIDATE
        )


def apply_merges(
    merges: MergeTable,
    symbols: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> None:
    """Merge ``symbols`` in place, storing each piece at the position of its first character.

    ``offsets`` are the unit boundaries in ``symbols``. A unit's key is its document key plus
    ``position << ID_BITS``, where ``position`` is the unit's character offset in the document.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    for prev_width, width in zip((1, *_BATCH_WIDTHS), _BATCH_WIDTHS):
        bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        for batch_start in range(0, len(bucket), _UNITS_PER_BATCH):
            batch = bucket[batch_start : batch_start + _UNITS_PER_BATCH]
            _merge_batch(
                merges, symbols, starts[batch], lengths[batch], keys[batch], dropout
            )
    for unit in np.flatnonzero(lengths > _BATCH_WIDTHS[-1]):
        unit_symbols = symbols[offsets[unit] : offsets[unit + 1]]
        unit_symbols[:] = _merge_with_heap(merges, unit_symbols, keys[unit], dropout)


def is_merge_dropped(
    keys: np.ndarray, pos_and_piece: np.ndarray, dropout: float
) -> np.ndarray:
    return splitmix64_mix(keys + pos_and_piece) >> 11 < int(dropout * 2**53)


def _merge_batch(
    merges: MergeTable,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> None:
    """Merge a batch of units in lockstep, as columns of a grid with a padding row at each end."""
    n_units, width = len(starts), int(lengths.max())
    positions = np.arange(width)[:, None]
    in_bounds = positions < lengths
    symbol_indices = (starts + positions)[in_bounds]
    grid = np.full((width + 2, n_units), TOMBSTONE)
    grid[1:-1][in_bounds] = symbols[symbol_indices]
    cells = grid.ravel()
    agenda = np.full(grid.shape, NO_CANDIDATE)
    initial_candidates = merges.offered(grid[1:-2].ravel(), grid[2:-1].ravel())
    agenda[1:-2] = initial_candidates.reshape(-1, n_units) | (positions[:-1] << ID_BITS)
    entries = agenda.ravel()
    prev_idx = np.arange(cells.size) - n_units
    next_idx = np.arange(cells.size) + n_units

    while len(
        active := np.flatnonzero((best := agenda[1:-2].min(axis=0)) < NO_CANDIDATE)
    ):
        popped = best[active] & 0xFFFFFFFF
        left = ((popped >> ID_BITS) + 1) * n_units + active
        entries[left] = NO_CANDIDATE
        accepted = np.flatnonzero(
            ~is_merge_dropped(keys[active], popped.view(np.uint64), dropout)
        )
        left, popped = left[accepted], popped[accepted]

        piece, right = popped & ID_MASK, next_idx[left]
        previous = prev_idx[left]
        following = next_idx[right]
        cells[left], cells[right], entries[right] = piece, TOMBSTONE, NO_CANDIDATE
        next_idx[left], prev_idx[following] = following, left
        entries[left] = merges.offered(piece, cells[following]) | (popped - piece)
        previous_pos = (previous // n_units - 1) << ID_BITS
        entries[previous] = merges.offered(cells[previous], piece) | previous_pos
    symbols[symbol_indices] = grid[1:-1][in_bounds]


def _merge_with_heap(
    merges: MergeTable, symbols: np.ndarray, key: np.uint64, dropout: float
) -> list[int]:
    cells = [*symbols.tolist(), TOMBSTONE]
    prev_idx = list(range(-1, len(cells)))
    next_idx = list(range(1, len(cells) + 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def push_candidate(left: int, right: int) -> None:
        if (merge := merges.offer(cells[left], cells[right])) != NO_CANDIDATE:
            heapq.heappush(
                agenda, (merge >> 32, left, merge & ID_MASK, cells[left], cells[right])
            )

    for pos in range(len(symbols) - 1):
        push_candidate(pos, pos + 1)
    with np.errstate(over="ignore"):
        while agenda:
            _, left, piece, *expected_pair = heapq.heappop(agenda)
            right = next_idx[left]
            if [cells[left], cells[right]] != expected_pair:
                continue
            if is_merge_dropped(key, np.uint64((left << ID_BITS) | piece), dropout):
                continue
            cells[left], cells[right] = piece, TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left], left)
            push_candidate(left, next_idx[left])
    return cells[:-1]

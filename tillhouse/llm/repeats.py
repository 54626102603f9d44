"""Exact substring deduplication across documents, using a bucketed suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* is its minimizer, the
smallest hash of any k-gram inside it. Equal windows have equal anchors, so the suffix array can be
partitioned into buckets by anchor without losing a match. Adjacent windows usually share an anchor
and are shuffled together as one *fragment* of text.

Documents are partitioned once into *shards* of bounded size, which exchange messages with buckets:

1. Shards count their anchors. Buckets report which ones occur more than once in the corpus;
   windows with any other anchor are unique and need no sorting.
2. Shards send one copy of each fragment with a shared anchor. To avoid skew, the windows of a hot
   anchor are sent individually instead, partitioned by the hash of the whole window.
3. Buckets build their suffix array by deep-shallow sorting. In each run of equal windows, those
   outside the document with the smallest id are reported as duplicates.
4. Shards remove the reported windows.

Hashes are used only for partitioning; windows are always compared byte for byte. Messages from one
sender to one receiver are packed into a single row of arrays.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_array,
    list_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
    run_offsets,
    find_true_runs,
    utf8_bytes,
)
from tillhouse.llm.deep_shallow import sort_suffixes
from tillhouse.llm.frames import get_shuffle_partitions

MIN_LENGTH = 50
SHARD_BYTES = 8 << 20

# Bytes or suffixes per NumPy batch, small enough to keep the arrays in the CPU cache.
_SLICE_SIZE = 1 << 16
# Maximum windows per fragment, so that the count fits in a tinyint.
_FRAGMENT_WINDOWS = 127
# An anchor is a hot key if it has more than one fragment per this many bytes of an average shard.
# That is about an eighth of the average load per bucket.
_BYTES_PER_HOT_KEY_FRAGMENT = 128

_ROUTING_SCHEMA = "shard int, bucket int"
_COUNTS_SCHEMA = f"{_ROUTING_SCHEMA}, anchor array<int>, fragments array<int>"
_SHARED_ANCHORS_SCHEMA = f"{_ROUTING_SCHEMA}, anchor array<int>, crowded array<boolean>"
_FRAGMENTS_SCHEMA = f"""{_ROUTING_SCHEMA}, anchor array<int>, doc_id array<bigint>, place array<int>,
    windows array<tinyint>, text binary, copy_start array<int>, copy_end array<int>"""
_REMOVAL_SPANS_SCHEMA = f"{_ROUTING_SCHEMA}, start array<int>, end array<int>"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint,
    removed array<struct<start: bigint, end: bigint>>, kept binary"""


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as
    half-open byte ranges, and the ``kept`` bytes, which can begin or end inside a UTF-8 character.
    Matches are computed on the original input and never cross document boundaries. Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and null ids
    sort last. Text is never truncated. Empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(nvl(text, '')) AS text")
    total_bytes = texts.selectExpr("nvl(sum(octet_length(text) + 8), 0)").first()[0]
    num_shards = max(get_shuffle_partitions(docs), total_bytes // shard_bytes + 1)
    job = _SubstringDedupJob(
        min_length,
        num_shards,
        max(2, total_bytes // num_shards // _BYTES_PER_HOT_KEY_FRAGMENT),
    )

    # All three shard-side steps reuse this single shuffle of the texts.
    sharded = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    )
    sharded = sharded.repartitionById(num_shards, "shard")

    def group_by_receiver(messages: DataFrame, receiver_col: str) -> GroupedData:
        return messages.repartitionById(num_shards, receiver_col).groupBy(receiver_col)

    def apply_per_bucket(step: Callable, messages: DataFrame, schema: str) -> DataFrame:
        return group_by_receiver(messages, "bucket").applyInArrow(
            lambda received: step(received), schema
        )

    def apply_per_shard(step: Callable, messages: DataFrame, schema: str) -> DataFrame:
        # The messages derive from the same DataFrame, so alias its columns to avoid ambiguity.
        shard_docs = sharded.selectExpr(
            *(f"{name} AS {name}" for name in sharded.columns)
        ).groupBy("shard")
        cogrouped = shard_docs.cogroup(group_by_receiver(messages, "shard"))
        return cogrouped.applyInArrow(
            lambda rows, received: step(rows, received), schema
        )

    counts = sharded.groupBy("shard").applyInArrow(
        lambda rows: job.count_anchors(rows), _COUNTS_SCHEMA
    )
    shared_anchors = apply_per_bucket(job.find_shared, counts, _SHARED_ANCHORS_SCHEMA)
    fragments = apply_per_shard(job.send_fragments, shared_anchors, _FRAGMENTS_SCHEMA)
    removal_spans = apply_per_bucket(job.find_repeats, fragments, _REMOVAL_SPANS_SCHEMA)
    return apply_per_shard(job.cut, removal_spans, _RESULT_SCHEMA)


class _Shard:
    """A shard's concatenated texts, sorted so that offsets are deterministic across retries."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["shard"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = utf8_bytes(docs["text"].combine_chunks())

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        ids = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[np.searchsorted(self.offsets, positions, "right") - 1]


class _Fragments(NamedTuple):
    """Runs of consecutive windows in a shard, each with a start offset, window count and anchor."""

    place: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def pick(self, selector: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[selector] for column in self))

    @staticmethod
    def joined(parts: list["_Fragments"]) -> "_Fragments":
        return _Fragments(*(np.concatenate(column) for column in zip(*parts)))


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Steps of a deduplication run. An anchor packs a bucket (high 32 bits) and a hash (low 32)."""

    min_length: int
    buckets: int
    crowd: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        anchors, counts = np.unique(self._fragments(shard).anchor, return_counts=True)
        columns = {
            "anchor": anchors.astype(np.int32),
            "fragments": counts.astype(np.int32),
        }
        return _pack_messages({"shard": shard.number}, "bucket", anchors >> 32, columns)

    def find_shared(self, received: pa.Table) -> pa.Table:
        anchors = _flatten_column(received, "anchor")
        anchor_codes = pd.factorize(anchors)[0]
        totals = np.bincount(anchor_codes, _flatten_column(received, "fragments"))[
            anchor_codes
        ]
        shared_idx = np.flatnonzero(totals > 1)
        columns = {
            "anchor": anchors[shared_idx],
            "crowded": totals[shared_idx] > self.crowd,
        }
        shard_ids = _expand_routing_keys(received, "shard", "anchor")[shared_idx]
        return _pack_messages(
            {"bucket": received["bucket"][0].as_py()}, "shard", shard_ids, columns
        )

    def send_fragments(self, docs: pa.Table, received: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        fragments = self._fragments(shard)
        bucket_ids = _expand_routing_keys(received, "bucket", "anchor")
        shared_anchors = (bucket_ids << 32) | _flatten_column(received, "anchor").view(
            np.uint32
        )
        fragments = fragments.pick(pd.Index(fragments.anchor).isin(shared_anchors))
        fragments, duplicates = self._split_off_copies(shard, fragments)

        is_hot = pd.Index(fragments.anchor).isin(
            shared_anchors[_flatten_column(received, "crowded")]
        )
        positions = concat_ranges(fragments.place[is_hot], fragments.windows[is_hot])
        hashes = _hash_windows(shard.data, self.min_length, positions)
        hot_windows = _Fragments(
            positions, np.ones_like(positions), self._routed(hashes)
        )
        hot_windows, hot_duplicates = self._split_off_copies(shard, hot_windows)

        outgoing = _Fragments.joined([fragments.pick(~is_hot), hot_windows])
        outgoing = outgoing.pick(np.argsort(outgoing.anchor >> 32, kind="stable"))
        columns = {
            "anchor": outgoing.anchor.astype(np.int32),
            "doc_id": shard.doc_id_at(outgoing.place),
            "place": outgoing.place.astype(np.int32),
            "windows": outgoing.windows.astype(np.int8),
            "text": self._texts(shard, outgoing),
        }
        sender = {"shard": shard.number}
        fragment_messages = _pack_messages(
            sender, "bucket", outgoing.anchor >> 32, columns
        )

        # Duplicates within the shard need no sorting. They pass through a bucket as removal spans.
        duplicates = _Fragments.joined([duplicates, hot_duplicates])
        starts, ends = _merge_intervals(
            duplicates.place,
            duplicates.place + duplicates.windows + self.min_length - 1,
        )
        spans = {
            "copy_start": starts.astype(np.int32),
            "copy_end": ends.astype(np.int32),
        }
        span_messages = _pack_messages(
            sender, "bucket", np.full(len(starts), shard.number), spans
        )
        return pa.concat_tables(
            [fragment_messages, span_messages], promote_options="default"
        )

    def find_repeats(self, received: pa.Table) -> pa.Table:
        window_counts = _flatten_column(received, "windows").astype(np.int64)
        doc_ids = _flatten_column(received, "doc_id")
        data = utf8_bytes(received["text"].drop_null().combine_chunks())[0]
        texts = binary_array(
            lengths_to_offsets(window_counts + self.min_length - 1), data
        )
        positions = (
            _expand_routing_keys(received, "shard", "place") << 32
        ) | _flatten_column(received, "place")
        shard_bits = _expand_routing_keys(received, "shard", "copy_start") << 32
        spans = [
            (
                shard_bits | _flatten_column(received, "copy_start"),
                shard_bits | _flatten_column(received, "copy_end"),
            )
        ]

        anchors = _flatten_column(received, "anchor")
        anchor_order = np.argsort(anchors)
        group_offsets = run_offsets(anchors[anchor_order])
        for group_slice in iter_row_slices(
            lengths_to_offsets(window_counts[anchor_order])[group_offsets],
            4 * _SLICE_SIZE,
        ):
            batch = anchor_order[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            min_doc_ids = self._window_owners(
                texts.take(batch), anchors[batch], doc_ids[batch]
            )
            is_duplicate = min_doc_ids < np.repeat(doc_ids[batch], window_counts[batch])
            run_starts, ends = find_true_runs(
                is_duplicate, lengths_to_offsets(window_counts[batch])
            )
            starts = concat_ranges(positions[batch], window_counts[batch])[run_starts]
            spans.append((starts, starts + (ends - run_starts) + self.min_length - 1))

        starts, ends = _merge_intervals(
            *(np.concatenate(column) for column in zip(*spans))
        )
        columns = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        return _pack_messages(
            {"bucket": received["bucket"][0].as_py()}, "shard", starts >> 32, columns
        )

    def cut(self, docs: pa.Table, received: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        boundaries = np.column_stack(
            _merge_intervals(
                _flatten_column(received, "start"), _flatten_column(received, "end")
            )
        ).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(shard.data))
        is_removed = np.repeat(
            np.arange(len(segment_lengths)) % 2 == 1, segment_lengths
        )

        starts, ends = find_true_runs(is_removed, shard.offsets)
        span_offsets = np.searchsorted(starts, shard.offsets)
        doc_starts = np.repeat(shard.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        output_offsets = shard.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(shard.offsets),
                "removed": list_array(span_offsets, spans),
                "kept": binary_array(output_offsets, shard.data[~is_removed]),
            }
        )

    def _window_owners(
        self, texts: pa.Array, anchors: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the smallest doc id containing each window. Fragments must be sorted by anchor."""
        encoded = texts.dictionary_encode()
        text_codes = encoded.indices.to_numpy()
        data, offsets = utf8_bytes(encoded.dictionary)
        window_counts = np.diff(offsets) - (self.min_length - 1)
        window_offsets = lengths_to_offsets(window_counts)
        text_anchors = np.empty(len(window_counts), anchors.dtype)
        text_anchors[text_codes] = anchors

        bucket_offsets = window_offsets[run_offsets(text_anchors)]
        order, is_tied = sort_suffixes(
            data,
            concat_ranges(offsets[:-1], window_counts),
            bucket_offsets,
            self.min_length,
        )
        min_doc_ids = np.repeat(_minimum_by(text_codes, doc_ids), window_counts)
        run_starts = np.flatnonzero(~is_tied)
        run_min_ids = np.minimum.reduceat(min_doc_ids[order], run_starts)
        min_doc_ids[order] = np.repeat(
            run_min_ids, np.diff(run_starts, append=len(order))
        )
        return min_doc_ids[
            concat_ranges(window_offsets[text_codes], window_counts[text_codes])
        ]

    def _fragments(self, shard: _Shard) -> _Fragments:
        """Group a shard's windows into consecutive runs that share an anchor."""
        kgram_length = max(1, 2 * self.min_length // 5)
        lengths = np.diff(shard.offsets)
        window_counts = np.maximum(lengths - self.min_length + 1, 0)
        pattern = np.tile([True, False], len(lengths))
        is_window = np.repeat(
            pattern, np.column_stack([window_counts, lengths - window_counts]).ravel()
        )

        parts = [_Fragments(*np.zeros((3, 0), np.int64))]
        for batch_start in range(0, len(shard.data) - self.min_length + 1, _SLICE_SIZE):
            hashes = _hash_windows(
                shard.data[batch_start:][: _SLICE_SIZE + self.min_length - 1],
                kgram_length,
            )
            minimizers = _sliding_minimum(hashes, self.min_length - kgram_length + 1)
            is_valid = is_window[batch_start : batch_start + len(minimizers)]
            runs = run_offsets((minimizers | np.uint64(1)) * is_valid)
            starts, sizes = runs[:-1], np.diff(runs)
            fragment_counts = np.where(
                is_valid[starts], (sizes - 1) // _FRAGMENT_WINDOWS + 1, 0
            )
            offsets_in_run = (
                concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
                * _FRAGMENT_WINDOWS
            )
            starts = np.repeat(starts, fragment_counts) + offsets_in_run
            sizes = np.minimum(
                np.repeat(sizes, fragment_counts) - offsets_in_run, _FRAGMENT_WINDOWS
            )
            anchors = self._routed(minimizers[starts] | np.uint64(1))
            parts.append(_Fragments(batch_start + starts, sizes, anchors))
        return _Fragments.joined(parts)

    def _routed(self, hashes: np.ndarray) -> np.ndarray:
        bits = splitmix64_mix(hashes)
        return (((bits >> 32) % self.buckets << 32) | (bits & 0xFFFFFFFF)).view(
            np.int64
        )

    def _texts(self, shard: _Shard, fragments: _Fragments) -> pa.Array:
        lengths = fragments.windows + self.min_length - 1
        offsets = lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        for rows in iter_row_slices(offsets, _SLICE_SIZE):
            positions = concat_ranges(fragments.place[rows], lengths[rows])
            data[offsets[rows.start] : offsets[rows.stop]] = shard.data[positions]
        return binary_array(offsets, data)

    def _split_off_copies(
        self, shard: _Shard, fragments: _Fragments
    ) -> tuple[_Fragments, _Fragments]:
        """Split fragments into originals and duplicates of an earlier document in the shard."""
        text_codes = (
            self._texts(shard, fragments).dictionary_encode().indices.to_numpy()
        )
        doc_ids = shard.doc_id_at(fragments.place)
        is_duplicate = doc_ids > _minimum_by(text_codes, doc_ids)[text_codes]
        return fragments.pick(~is_duplicate), fragments.pick(is_duplicate)


def _hash_windows(
    data: np.ndarray, length: int, positions: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``length``-byte windows at ``positions``, or at every valid position if omitted."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    selector = slice(len(data) - length + 1) if positions is None else positions
    hashes = np.uint64(0x243F6A8885A308D3)
    for offset in range(0, length, 8):
        hashes = hashes ^ (words[offset:][selector] << 8 * max(offset + 8 - length, 0))
        hashes ^= hashes >> 29
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _minimum_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def _pack_messages(
    sender: dict[str, int], receiver_col: str, receivers: np.ndarray, columns: dict
) -> pa.Table:
    """Pack consecutive messages to the same receiver into one row, concatenating their texts."""
    runs = run_offsets(receivers)
    packed = {
        name: np.full(len(runs) - 1, sender_id, np.int32)
        for name, sender_id in sender.items()
    }
    packed[receiver_col] = receivers[runs[:-1]].astype(np.int32)
    for name, values in columns.items():
        if isinstance(values, np.ndarray):
            packed[name] = list_array(runs, values)
        else:
            data, offsets = utf8_bytes(values)
            packed[name] = binary_array(offsets[runs], data)
    return pa.table(packed)


def _flatten_column(messages: pa.Table, column: str) -> np.ndarray:
    return messages[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _expand_routing_keys(
    messages: pa.Table, routing_col: str, column: str
) -> np.ndarray:
    """Return the shard or bucket id for each element of ``_flatten_column(messages, column)``."""
    sizes = messages[column].combine_chunks().value_lengths().fill_null(0).to_numpy()
    return np.repeat(messages[routing_col].to_numpy().astype(np.int64), sizes)

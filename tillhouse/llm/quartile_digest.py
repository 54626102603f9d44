"""Locality-sensitive document fingerprints: similar texts produce similar digests.

Six triplets from every five-byte window are hashed into 128 buckets. The digest consists of a
header with the text length and quartile ratios, followed by the quartile of each bucket's count.
The design follows Oliver, Cheng and Chen, "TLSH - a locality sensitive hash" (2013), but uses a
different hash function, so the digests are not compatible with TLSH.

A digest has 70 hex digits: two for the length, two for each ratio, and two bits per bucket.
"""

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import binary_array, splitmix64_mix, utf8_bytes
from tillhouse.llm.frames import apply_text_kernel

NUM_BUCKETS = 128
WINDOW_SIZE = 5
# Typical distance between unrelated texts; larger distances carry no extra information.
MAX_DISTANCE = 300

# Lengths are encoded on a logarithmic scale with this base, and ratios in sixteenths.
_LENGTH_BASE = 1.5
_RATIO_STEPS = 16
# Penalties for each header field step beyond the first, and for buckets in opposite quartiles.
_HEADER_STEP_COST = 12
_OPPOSITE_QUARTILE_COST = 6
_HEADER_BYTES = 3
_LOW_BITS_MASK = 0x55555555


def digest(text: Column | str) -> Column:
    """Compute the digest of the full text, of any length. Null and empty texts give all zeros."""
    return F.lower(
        F.hex(apply_text_kernel(_compute_digests, "binary", text, slice_bytes=1 << 16))
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the digest distance, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null."""

    def sum_costs(
        offset: int, n_fields: int, field_width: int, cost_fn: Callable
    ) -> Column:
        def parse_fields(digest: Column | str) -> Column:
            section = F.substring(digest, offset + 1, n_fields * field_width)
            hex_fields = F.regexp_extract_all(section, F.lit("." * field_width), 0)
            return F.transform(
                hex_fields, lambda field: F.conv(field, 16, 10).cast("bigint")
            )

        costs = F.zip_with(parse_fields(left), parse_fields(right), cost_fn)
        return F.aggregate(costs, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    header = sum_costs(0, _HEADER_BYTES, 2, _header_cost)
    body = sum_costs(2 * _HEADER_BYTES, NUM_BUCKETS // 16, 8, _bucket_costs)
    capped = F.least(header + body, F.lit(MAX_DISTANCE)).cast("int")
    return F.when(F.isnotnull(left) & F.isnotnull(right), capped)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (equal)."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _header_cost(left: Column, right: Column) -> Column:
    steps = F.abs(left - right)
    return F.when(steps <= 1, steps).otherwise((steps - 1) * _HEADER_STEP_COST)


def _bucket_costs(left: Column, right: Column) -> Column:
    """Sum the distances between sixteen pairs of two-bit quartiles without unpacking them."""

    def count_flags(flags: Column) -> Column:
        return F.bit_count(flags.bitwiseAND(_LOW_BITS_MASK))

    low = left.bitwiseXOR(right)
    high = F.shiftright(low, 1)
    both = low.bitwiseAND(high)
    middle = both.bitwiseAND(left.bitwiseXOR(F.shiftright(left, 1)))
    one_bit = (count_flags(low) - count_flags(both)) + 2 * (
        count_flags(high) - count_flags(both)
    )
    return (
        one_bit
        + count_flags(middle)
        + _OPPOSITE_QUARTILE_COST * (count_flags(both) - count_flags(middle))
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    levels = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    body = levels.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1])
    length = np.log1p(np.diff(offsets)) // np.log(_LENGTH_BASE)
    ratios = _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.column_stack([length, ratios, body]).astype(np.uint8)
    return binary_array(np.arange(len(texts) + 1) * digests.shape[1], digests.ravel())


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count hashed triplets (each byte with any two of the previous four), left-padding with 0."""
    pad, n_texts = WINDOW_SIZE - 1, len(offsets) - 1
    padded = np.insert(data, np.repeat(offsets[:-1], pad), 0).astype(np.uint32)
    # Windows that end in padding are counted in an extra row, which is dropped from the result.
    text_indices = np.column_stack(
        [np.full(n_texts, n_texts), np.arange(n_texts)]
    ).ravel()
    sizes = np.column_stack([np.full(n_texts, pad), np.diff(offsets)]).ravel()
    row_offsets = np.repeat(text_indices * NUM_BUCKETS, sizes)[pad:]

    counts = np.zeros((n_texts + 1) * NUM_BUCKETS, np.int64)
    pairs = list(combinations(range(pad), 2))
    factors = (
        splitmix64_mix(np.arange(1, len(pairs) + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    for (first, second), factor in zip(pairs, factors):
        hashes = (padded[first : first - pad] << 16) | (
            padded[second : second - pad] << 8
        )
        hashes |= padded[pad:]
        hashes *= factor
        hashes ^= hashes >> 15
        hashes *= factor
        counts += np.bincount(
            row_offsets + hashes // (2**32 // NUM_BUCKETS), minlength=len(counts)
        )
    return counts.reshape(-1, NUM_BUCKETS)[:-1]

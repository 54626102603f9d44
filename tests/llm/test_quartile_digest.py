"""Test quartile digests and their distances against byte-by-byte reference implementations."""

import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillhouse.llm.arrays import splitmix64_mix
from tillhouse.llm.quartile_digest import (
    MAX_DISTANCE,
    digest_distance,
    digest,
    digest_similarity,
)
from tillhouse.operators.frames import create_local_df

HASH_MULTIPLIERS = [
    int(multiplier) % 2**32 | 1
    for multiplier in splitmix64_mix(np.arange(1, 7, dtype=np.uint64))
]


def plain_digest(text):
    data = bytes(4) + (text or "").encode()
    counts = [0] * 128
    for offset in range(len(data) - 4):
        for (first, second), multiplier in zip(
            combinations(range(4), 2), HASH_MULTIPLIERS
        ):
            triplet = (
                data[offset + first] << 16
                | data[offset + second] << 8
                | data[offset + 4]
            )
            hash_value = triplet * multiplier % 2**32
            counts[(hash_value ^ hash_value >> 15) * multiplier % 2**32 >> 25] += 1
    quartiles = [sorted(counts)[i] for i in (31, 63, 95)]
    header = [int(math.log(len(data) - 3, 1.5))]
    header += [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    bucket_codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{bytes(header).hex()}{int(bucket_codes, 4):064x}"


def reference_distance(left, right):
    header_diffs = (
        abs(a - b) for a, b in zip(bytes.fromhex(left[:6]), bytes.fromhex(right[:6]))
    )
    header_distance = sum(
        diff if diff <= 1 else 12 * (diff - 1) for diff in header_diffs
    )
    bucket_diffs = (
        abs((int(left, 16) >> shift & 3) - (int(right, 16) >> shift & 3))
        for shift in range(0, 256, 2)
    )
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in bucket_diffs),
        MAX_DISTANCE,
    )


def test_edge_case_digests_are_independent_of_adjacent_rows(spark):
    expected = list(map(plain_digest, EDGE_CASE_TEXTS))
    docs = with_conflicting_columns(create_documents(spark, EDGE_CASE_TEXTS * 2))
    assert_same_rows(docs.select("doc_id", digest("text")), enumerate(expected * 2))
    assert expected[0] == expected[1] == "0" * 70


def test_distance_matches_reference(spark):
    rng, pairs = random.Random(3), []
    for num_edits in range(0, 140, 2):
        right = list(left := plain_digest(generate_text(num_edits, 50)))
        for _ in range(num_edits):
            right[rng.choice([1, 3, 5, *range(6, 70)])] = rng.choice("0123456789abcdef")
        pairs.append((left, "".join(right)))
    df = create_local_df(spark, [*pairs, (None, left)], "a string, b string")
    actual = df.select(digest_distance("a", "b"), digest_distance("b", "a")).collect()
    assert actual == [
        *((reference_distance(*pair),) * 2 for pair in pairs),
        (None, None),
    ]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 600)
    replacement = generate_text(1, 600, "south")
    edited_rows = [
        (replacement[:prefix_len] + text[prefix_len:],)
        for prefix_len in (0, 100, 800, len(text))
    ]
    similarity = digest_similarity(digest("text"), digest(F.lit(text)))
    scores = [
        row[0]
        for row in create_local_df(spark, edited_rows, "text string")
        .select(similarity)
        .collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0
    assert scores[1] > 0.85 and scores[3] < 0.4


def test_empty_input_returns_no_rows(spark):
    assert create_documents(spark, []).select(digest("text")).collect() == []

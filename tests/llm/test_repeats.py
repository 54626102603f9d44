"""Test suffix sorting against Python's sort, and substring deduplication against brute force."""

import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from tillhouse.llm import queries
from tillhouse.llm.deep_shallow import sort_suffixes
from tillhouse.llm.repeats import remove_repeats


def reference_remove_repeats(docs, min_length):
    """Yield ``doc_id``, byte length, removed spans and remaining bytes per ``(doc_id, text)``."""
    seen_windows = set()
    sorted_docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    for doc_id, rows in groupby(sorted_docs, key=lambda doc: doc[0]):
        doc_windows = set()
        for _, text in rows:
            data = (text or "").encode()
            duplicate_mask = np.zeros(len(data), bool)
            for offset in range(len(data) - min_length + 1):
                doc_windows.add(window := data[offset : offset + min_length])
                if window in seen_windows:
                    duplicate_mask[offset : offset + min_length] = True
            spans = np.flatnonzero(
                np.diff(duplicate_mask, prepend=False, append=False)
            ).reshape(-1, 2)
            remaining = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
            yield doc_id, len(data), tuple(map(tuple, spans)), remaining
        seen_windows |= doc_windows


@settings(max_examples=150, deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from([1, 7, 16, 17, 24, 50]))
def test_suffixes_are_sorted_within_buckets(rng, depth):
    phrases = [
        bytes(rng.choices([0, 1, 128, 255], k=rng.randint(1, 30))) for _ in range(3)
    ]
    text = b"".join(rng.choices(phrases, k=60))
    suffix_starts = rng.sample(range(len(text) - depth + 1), len(text) - depth + 1)
    bucket_offsets = sorted({0, rng.randrange(len(suffix_starts)), len(suffix_starts)})
    order, is_tied = sort_suffixes(
        np.frombuffer(text, np.uint8),
        np.array(suffix_starts),
        np.array(bucket_offsets),
        depth,
    )
    windows = [text[offset : offset + depth] for offset in suffix_starts]
    for start, end in pairwise(bucket_offsets):
        expected = sorted(windows[start:end])
        assert sorted(order[start:end]) == list(range(start, end))
        assert [windows[i] for i in order[start:end]] == expected
        assert is_tied[start:end].tolist() == [
            False,
            *(a == b for a, b in pairwise(expected)),
        ]


@pytest.mark.parametrize("length", [3, 50])
def test_edge_case_documents_match_brute_force(spark, length):
    rng = random.Random(2)
    passage = generate_text(5, 40, "south")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        EDGE_CASE_TEXTS[-1][1000:150_000],
        "ab" * 400,
        "ba" * 90,
    ]
    texts += [
        generate_text(n, 9) + passage[n % 30 : 40 + n] + generate_text(-n, 9)
        for n in range(1, 200)
    ]
    ids = [rng.randrange(-(2**62), 2**62) for _ in texts]
    ids, texts = [*ids, 7, 7, None, None], [
        *texts,
        *[generate_text(9, 50, "south")] * 2,
        passage,
        "q" * 99,
    ]
    docs = with_conflicting_columns(create_documents(spark, texts, ids))
    result_df = remove_repeats(docs, length, shard_bytes=40_000)
    assert_same_rows(result_df, reference_remove_repeats(zip(ids, texts), length))


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    text = "".join(map(chr, range(40, 120)))
    texts = [
        text[:40],
        text[40:],
        text,
        "#" + text[:49],
        "!" + text[:50] + "!" + text[30:],
    ]
    removed_spans = dict(
        remove_repeats(create_documents(spark, texts))["doc_id", "removed"].collect()
    )
    assert removed_spans == {0: [], 1: [], 2: [], 3: [], 4: [(1, 51), (52, 102)]}


def test_detects_boilerplate_spread_across_buckets(spark):
    line = "this very common line is a little over fifty bytes in length"
    texts = [
        f"{generate_text(n, 3)} {line[: 45 + n % 20]} {generate_text(-n, 3)}"
        for n in range(1500)
    ]
    result_df = remove_repeats(create_documents(spark, texts))
    assert_same_rows(result_df, reference_remove_repeats(enumerate(texts), 50))


def test_query_matches_brute_force_and_scans_input_once(spark, sample_data):
    sf_dir = str(sample_data / "sf0.001")
    docs = queries.read_table(spark, sf_dir, "documents")["doc_id", "text"].collect()
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_remove_repeats(docs, 50)
    ]
    result_df = queries.repeated_passages(spark, sf_dir)
    assert_same_rows(result_df, expected)
    assert get_executed_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_texts(spark, texts):
    assert_same_rows(
        remove_repeats(create_documents(spark, texts)),
        reference_remove_repeats(enumerate(texts), 50),
    )

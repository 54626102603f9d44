"""Test SimHash fingerprints, neighbor pairs and connected components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from tillhouse.llm import gray_index, queries, simhash
from tillhouse.llm.gray_index import GrayIndex, find_connected_components
from tillhouse.operators.frames import create_local_df


def plain_fingerprint(text, shingle_words=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    count = max(len(words) - shingle_words + 1, 1) if words else 0
    shingles = (" ".join(words[i : i + shingle_words]) for i in range(count))
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > count
    )


def reference_components(ids, fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        labels != (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_clustered_fingerprints(count, seed=0):
    """Generate random walks of up to three bit flips per step and a cluster sharing its high bits."""
    rng = random.Random(seed)
    cluster = ((0xABC << 52) + rng.getrandbits(16) for _ in range(count // 3))
    fingerprints = [0, 2**64 - 1, 2**63, *cluster]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        fingerprints.append(
            rng.getrandbits(64) if rng.random() < 0.1 else fingerprints[-1] ^ flip_mask
        )
    return fingerprints


def signed(value):
    return value - (value >> 63 << 64)


def sort_by_gray_rank(fingerprints):
    def gray_rank(code):
        return code and code ^ gray_rank(code >> 1)

    return np.array(sorted(set(fingerprints), key=gray_rank), np.uint64)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_edge_case_fingerprints_match_reference(spark, shingle_words):
    actual_df = create_documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", simhash.simhash("text", shingle_words)
    )
    expected = [
        signed(plain_fingerprint(text, shingle_words)) for text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(actual_df, enumerate(expected))


@pytest.mark.parametrize(("count", "distance"), [(3, 1), (700, 0), (700, 2), (700, 5)])
def test_index_finds_exact_pairs_within_hamming_distance(count, distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_FRONTIER", 500)
    codes = sort_by_gray_rank(generate_clustered_fingerprints(count))
    actual = [
        pair
        for batch in GrayIndex(codes).search(codes, distance)
        for pair in zip(*batch)
    ]
    assert_same_rows(
        actual, np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= distance)
    )


def test_root_to_leaf_masks_cover_each_bit_once():
    codes = sort_by_gray_rank(generate_clustered_fingerprints(300))
    nodes = np.arange(len(codes))
    bit_counts = np.zeros(len(codes), int)
    for _, masks in reversed(GrayIndex(codes).levels):
        bit_counts = bit_counts + np.bitwise_count(masks[nodes])
        nodes = nodes // gray_index.FANOUT
    assert set(bit_counts) == {64}


def test_long_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(5000)
    edge_batches = zip(np.array_split(chain[:-1], 7), np.array_split(chain[1:], 7))
    assert find_connected_components(5001, edge_batches).tolist() == [0] * 5000 + [5000]


@pytest.mark.parametrize(("distance", "block_size"), [(0, 1000), (2, 60), (3, 150)])
def test_components_across_many_blocks(spark, distance, block_size):
    fingerprints = generate_clustered_fingerprints(600, seed=distance)
    fingerprints += fingerprints[-1:] * 300
    ids = random.Random(1).sample(range(-(2**61), 2**61), len(fingerprints))
    rows = list(zip(ids, map(signed, fingerprints)))
    df = create_local_df(spark, rows, "doc_id bigint, fingerprint bigint")
    actual_df = simhash.group_fingerprints(df, distance, block_size).drop("fingerprint")
    assert_same_rows(
        actual_df, zip(ids, reference_components(ids, fingerprints, distance))
    )


def test_query_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    ids, texts = zip(
        *queries.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_components(ids, fingerprints, 2),
    )
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 4000)
    texts = [
        long_text + " more",
        long_text.upper(),
        long_text,
        None,
        "",
        "alone",
        "alone",
        "nameless",
        "nameless",
    ]
    docs = with_conflicting_columns(
        create_documents(spark, texts, [3, 2, 9, 5, 4, 7, 7, None, None])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df["doc_id", "place"],
        [(n, "extra") for n in (2, 4, 7, None, None)],
    )


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    docs = create_documents(
        spark, [generate_text(n % 20, 40) for n in range(30)], list(range(30))
    )
    deduplicated_df = simhash.drop_near_duplicates(docs.withColumn("a.b", docs.doc_id))
    assert_same_rows(
        deduplicated_df.select("doc_id", "`a.b`"), [(n, n) for n in range(20)]
    )
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)


def test_deduplication_handles_empty_table(spark):
    assert simhash.drop_near_duplicates(create_documents(spark, [])).collect() == []

"""Test BPE dropout against SentencePiece and a reference implementation, and check round trips."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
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
from tillhouse.llm.frames import get_tokenizer_path
from tillhouse.llm.merge_agenda import ID_BITS, is_merge_dropped
from tillhouse.llm.pieces import decode_documents, encode_documents
from tillhouse.operators.frames import create_local_df

FRAGMENTS = st.sampled_from(
    ["the", "ing", "aa", "a" * 30, " " * 25, *" é\n梦\U0001f9ec"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )


def reference_bpe_dropout(processor, text, key, dropout):
    """Encode ``text`` with naive BPE dropout, rescanning all adjacent pairs for every merge."""
    symbols = list(enumerate(("▁" + text.replace(" ", "▁")) if text else ""))
    dropped_merges = set()
    while candidates := [
        (-processor.get_score(piece_id), offset, i, piece_id)
        for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (piece_id := processor.piece_to_id(left + right)) > 258
        and (offset, piece_id) not in dropped_merges
    ]:
        _, offset, i, piece_id = min(candidates)
        if is_merge_dropped(
            np.array([key], np.uint64), np.uint64(offset << ID_BITS | piece_id), dropout
        ):
            dropped_merges.add((offset, piece_id))
        else:
            symbols[i : i + 2] = [(offset, processor.id_to_piece(piece_id))]
    symbol_pieces = (
        (
            [symbol]
            if processor.piece_to_id(symbol)
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
        for _, symbol in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(TEXTS, min_size=1, max_size=4), st.integers(0, 2**64 - 1), st.floats(0, 1)
)
def test_bpe_dropout_matches_reference(model, library, texts, key, dropout):
    texts = [text.replace("▁", "_") for text in texts]
    encoded = model.encode(
        pa.array(texts), np.full(len(texts), key, np.uint64), dropout
    )
    assert encoded.to_pylist() == [
        reference_bpe_dropout(library, text, key, dropout) for text in texts
    ]
    assert model.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_token_ids_match_sentencepiece_without_dropout(spark, model, library):
    texts = [text and text.replace("▁", "_") for text in EDGE_CASE_TEXTS]
    encoded_df = encode_documents(create_documents(spark, texts), model, dropout=0)
    expected = enumerate(library.encode([text or "" for text in texts]))
    assert_same_rows(encoded_df["doc_id", "token_ids"], expected)


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_edge_case_texts_round_trip_losslessly(spark, model, library, dropout):
    docs = with_conflicting_columns(create_documents(spark, EDGE_CASE_TEXTS))
    rows = decode_documents(
        encode_documents(docs, model, dropout).drop("text"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (
            row.text
            == library.decode(row.token_ids)
            == (EDGE_CASE_TEXTS[row.doc_id] or "")
        )
        assert (row.lossless, row.n_tokens, row.rank) == (
            True,
            len(row.token_ids),
            "extra",
        )


def test_encoding_depends_on_seed_and_doc_id_but_not_partitioning(spark, model):
    def collect_encodings(seed, num_partitions):
        docs = create_documents(
            spark, [generate_text(1, 200)] * 5, [1, 1, 2, None, None], num_partitions
        )
        return {
            tuple(row.token_ids)
            for row in encode_documents(docs, model, seed=seed).collect()
        }

    assert len(baseline := collect_encodings(0, 1)) == 3
    assert collect_encodings(0, 4) == baseline
    assert collect_encodings(1, 1).isdisjoint(baseline)


def test_token_count_increases_with_dropout(model):
    text = pa.array([generate_text(2, 500)])
    key = np.ones(1, np.uint64)
    token_counts = [len(model.encode(text, key, rate)[0]) for rate in (0, 0.1, 0.5, 1)]
    assert token_counts == sorted(set(token_counts))
    assert token_counts[-1] == len(text[0].as_py()) + 1


def test_decodes_missing_control_and_invalid_token_ids(spark, model):
    rows = [(None,), ([],), ([1, 2],), ([None, -1, 10**6],), ([3 + 0xFF],)]
    decoded_df = decode_documents(
        create_local_df(spark, rows, "token_ids array<int>"), model
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "", "�" * 3, "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(
            encode_documents(create_documents(spark, []), model), model
        ).collect()
        == []
    )


def test_query_encodes_each_document_once_and_losslessly(spark, sample_data):
    encoded_df = queries.dropout_encoding(spark, str(sample_data / "sf0.001"))
    assert [row.lossless for row in encoded_df.collect()] == [True] * 200
    plan = get_executed_plan(encoded_df)
    assert (plan.count("apply("), plan.count("Exchange")) == (1, 0)

"""SentencePiece encoding with seeded BPE dropout, and decoding.

Both are row-wise transformations with no shuffle. Dropped merges depend only on the seed, the
document id and the position in the text, so a retried task produces the same pieces.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_array,
    code_points,
    list_array,
    lengths_to_offsets,
    iter_row_slices,
    utf8_bytes,
)
from tillhouse.llm.frames import SLICE_BYTES, apply_text_kernel
from tillhouse.llm.merge_agenda import (
    ID_BITS,
    ID_MASK,
    TOMBSTONE,
    NO_CANDIDATE,
    MergeTable,
    apply_merges,
)

DEFAULT_DROPOUT = 0.1

_SPACE_MARK = "▁"
_NO_PIECE = ID_MASK
# Detects unsupported models: a normalizing or non-BPE model tokenizes this differently than we do.
_PROBE_TEXT = (
    " Unbelievable  ﬁndings\tof 1024 internationalization studies, Å \U0001f9ec "
)


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalization.

    Other models are rejected because they cannot round-trip text losslessly.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        all_ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in all_ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        piece_bytes = {piece: text.encode() for text, piece in vocab.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.unknown_id = model.unk_id()
        piece_bytes[self.unknown_id] = "�".encode()
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in all_ids], pa.binary()
        )

        characters = {
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        }
        self.character_ids = np.full(max(characters) + 2, _NO_PIECE)
        self.character_ids[list(characters)] = list(characters.values())
        bigrams = {
            pair
            for text in vocab
            for pair in pairwise(text)
            if all(c in vocab for c in pair)
        }
        self.neighbours = pd.Index(
            sorted((vocab[a] << ID_BITS) | vocab[b] for a, b in bigrams)
        )

        ranks = np.unique(
            [-model.get_score(piece) for piece in all_ids], return_inverse=True
        )[1]
        merges = {
            (vocab[text[:split]] << ID_BITS)
            | vocab[text[split:]]: (int(ranks[piece]) << 32)
            | piece
            for text, piece in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self.merges = MergeTable(
            pd.Index(list(merges)), np.array([*merges.values(), NO_CANDIDATE])
        )

        encoded = self.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), dropout=0
        )
        decoded = self.decode(encoded)[0].as_py()
        if (
            encoded[0].as_py() != model.encode(_PROBE_TEXT)
            or decoded != _PROBE_TEXT.encode()
        ):
            raise ValueError(
                f"{model_file} is no lossless BPE model with byte fallback"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, using its uint64 key to seed dropout."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        codepoints, offsets = code_points(prefixed)
        symbols = self.character_ids.take(codepoints, mode="clip")

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer((symbols[:-1] << ID_BITS) | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        units_per_text = np.diff(np.searchsorted(unit_offsets, offsets))
        positions = (unit_offsets[:-1] - np.repeat(offsets[:-1], units_per_text)).view(
            np.uint64
        )
        unit_keys = np.repeat(keys, units_per_text) + (positions << ID_BITS)
        apply_merges(self.merges, symbols, unit_offsets, unit_keys, dropout)

        starts = np.flatnonzero(symbols != TOMBSTONE)
        pieces, piece_offsets = self._with_byte_fallback(
            symbols[starts], codepoints[starts]
        )
        return list_array(
            piece_offsets[np.searchsorted(starts, offsets)], pieces.astype(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by ``encode``."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        data, offsets = utf8_bytes(self.spellings.take(ids))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        decoded = binary_array(offsets[list_offsets], data)
        trimmed = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)

    def _with_byte_fallback(
        self, pieces: np.ndarray, codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand out-of-vocabulary characters to byte ids; also return each piece's new offset."""
        is_oov = pieces == _NO_PIECE
        text = codepoints[is_oov].tobytes().decode("utf-32-le")
        sizes = np.ones(len(pieces), np.int64)
        sizes[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[is_oov], "right"
        )
        pieces = np.repeat(pieces, sizes)
        pieces[pieces == _NO_PIECE] = self.byte_ids[
            np.frombuffer(text.encode(), np.uint8)
        ]
        return pieces, lengths_to_offsets(sizes)


def encode_documents(
    docs: DataFrame, model: PieceModel, dropout: float = DEFAULT_DROPOUT, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips exactly).

    Without dropout the ids match the SentencePiece library, except that a literal U+2581 is encoded
    as bytes so that it does not decode to a space. Use a different seed for each epoch. Null and
    empty texts produce no pieces, and long texts are not truncated. Rows with duplicate or null ids
    share a dropout key, so duplicate rows get the same pieces. Empty input produces an empty
    DataFrame.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = model.encode(texts, keys.to_numpy().view(np.uint64), dropout)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    key = F.xxhash64(F.lit(seed).cast("bigint"), "doc_id")
    encoded = apply_text_kernel(
        encode, "struct<ids: array<int>, lossless: boolean>", "text", key
    )
    return (
        docs.withColumn("token_ids", encoded)
        .withColumn("n_tokens", F.size("token_ids.ids").cast("bigint"))
        .withColumn("lossless", F.col("token_ids.lossless"))
        .withColumn("token_ids", F.col("token_ids.ids"))
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null or empty lists decode to an empty string, and control pieces are skipped. Null ids, unknown
    ids and invalid UTF-8 bytes become U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            for rows in iter_row_slices(lengths_to_offsets(sizes), SLICE_BYTES):
                yield model.decode(id_lists[rows])

    return encoded.withColumn(
        "text", F.make_valid_utf8(decode("token_ids").cast("string"))
    )

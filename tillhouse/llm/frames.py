"""Spark helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import TillhouseError
from tillhouse.llm.arrays import lengths_to_offsets, iter_row_slices

SLICE_BYTES = 1 << 18

# Per-row overhead added to the text size, so that slices of empty strings are bounded too.
_ROW_BYTES = 64


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` as an Arrow UDF.

    The kernel receives whole texts, about ``slice_bytes`` at a time, so its working arrays fit in
    the CPU cache and memory use scales with the longest text, not the batch size. Nulls are
    replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            row_sizes = pc.binary_length(columns[0]).to_numpy() + _ROW_BYTES
            for row_slice in iter_row_slices(
                lengths_to_offsets(row_sizes), slice_bytes
            ):
                yield kernel(*(column[row_slice] for column in columns))

    texts = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    return F.arrow_udf(apply, return_type)(texts, *extra_cols)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key to handle skew.

    The salt is a hash of ``spread_by``, which distributes hot keys across partitions. Lookup rows
    are replicated only for the salts that occur with their key, so rare keys cost nothing extra.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df)))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise TillhouseError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)

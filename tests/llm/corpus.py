"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row place block shard bucket rank score predicted fingerprint component_id spans".split(),
    *"n_tokens token_ids lossless rate copies posterior domain toxic terms kept col pos".split(),
    *"_salt lot lines level number key depth root vector_id low wanted".split(),
    "odd.name",
)

_SYLLABLES = {
    "north": "ka lo mi ne su ta ri vo".split(),
    "south": "ße ü zé ph gy xa bw dj".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    rng = random.Random(f"{seed} {lang}")
    word_syllables = (
        rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "  leading,  double and trailing  ",
    "İstanbul ÅNGSTRÖM ß 漢字 \U0001f9ec é ▁ \x00     <s> <|endoftext|>",
    "a" * 3000,
    " " * 700 + "x",
    "line\r\nbreaks\n\n\n'tis 1234567 \x1f",
    generate_text(0, 70_000),
]


def create_documents(
    spark: SparkSession, texts, ids=None, num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``texts``. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})

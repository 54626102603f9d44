"""Parse a single string column, keeping the raw text alongside the result for inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DATE_LAYOUTS, parse_date
from tillhouse.functions.free_form_dates import (
    date_from_words,
    date_precision,
    normalize_date_text,
)
from tillhouse.functions.numbers import parse_money
from tillhouse.operators.frames import with_pushdown_barrier


def with_amounts(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a parsed amount column and drop rows whose price cannot be parsed."""
    return with_pushdown_barrier(
        df.withColumn(output_col, parse_money(input_col))
    ).dropna(subset=output_col)


def with_dates(
    df: DataFrame,
    input_col: str,
    output_col: str,
    formats: Sequence[str] = DATE_LAYOUTS,
) -> DataFrame:
    """Add a parsed date column and drop rows that match none of the given formats."""
    return with_pushdown_barrier(
        df.withColumn(output_col, parse_date(input_col, formats))
    ).dropna(subset=output_col)


def with_rescued_dates(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Return the rows that ``with_dates`` drops but whose text parses as a free-form date.

    ``date_precision`` is ``day`` for full dates and ``month`` or ``year`` for partial dates, which
    default to the first day of the period. Loads use this fallback only with ``free_form_dates``.
    """
    unparsed_df = df.filter(parse_date(input_col).isNull()).withColumn(
        "_words", normalize_date_text(input_col)
    )
    parsed_columns = {
        output_col: date_from_words("_words"),
        "date_precision": date_precision("_words"),
    }
    return with_pushdown_barrier(
        unparsed_df.withColumns(parsed_columns).drop("_words")
    ).dropna(subset=output_col)

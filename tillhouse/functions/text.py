"""Null, whitespace and case normalization for feed text."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame exports write for a missing value.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted_name(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_if_missing(column: str, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace empty strings, ``nan`` and exact null marker matches in the column with null."""
    name = quoted_name(column)
    return F.expr(f"IF({name} IN ({_null_markers_sql(null_markers)}), NULL, {name})")


def clean_column(column: str, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Strip whitespace from the named column and replace missing values with null.

    Null markers are matched before stripping, so a padded ``' NA'`` is kept as ``'NA'``.
    Only empty strings and ``'nan'`` still count as missing afterwards.
    """
    name = quoted_name(column)
    # Fast path: most values start and end in visible ASCII, and checking is far cheaper than btrim.
    is_trimmed = (
        f"{name} BETWEEN '!' AND '~' AND substring({name}, -1) BETWEEN '!' AND '~'"
    )
    stripped = f"btrim({name}, '{WHITESPACE}')"
    return F.expr(
        f"CASE WHEN {name} IN ({_null_markers_sql(null_markers)}) THEN NULL WHEN {is_trimmed} THEN {name}"
        f" WHEN {stripped} NOT IN ('', 'nan') THEN {stripped} END"
    )


def _null_markers_sql(null_markers: Sequence[str]) -> str:
    all_markers = sorted({"", "nan", *null_markers})
    escaped = (
        marker.replace("\\", "\\\\").replace("'", "\\'") for marker in all_markers
    )
    return ", ".join(f"'{marker}'" for marker in escaped)

"""Clean a raw feed and cast it to its schema.

The step order determines which rows are kept: clean each value, drop incomplete rows, deduplicate
on the string values, and only then parse. Two lines priced ``5.00`` and ``$5.00`` therefore remain
distinct, as do two that differ only in an extra column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import MissingColumnsError
from tillhouse.feeds.rules import DEFAULT_RULES, ReadingRules
from tillhouse.functions.dates import parse_date
from tillhouse.functions.free_form_dates import parse_any_date
from tillhouse.functions.numbers import parse_money, parse_integer
from tillhouse.functions.text import clean_column
from tillhouse.operators.frames import with_pushdown_barrier
from tillhouse.operators.merge import first_per_key
from tillhouse.operators.numbering import with_consecutive_keys, with_distinct_keys
from tillhouse.schema import FEEDS, MONEY, ORDER_DETAILS, Feed, Field

RECEIVED_AT = "received_at"

# Struct column with the text of each value that violates its type or width; null if all are valid.
TYPE_VIOLATIONS = "unfit_text"

# Rows with an unparseable price or date are dropped. Other type violations are kept for reporting.
_PARSERS = {MONEY: parse_money, "date": parse_date}


def clean_values(
    raw: DataFrame, feed: Feed, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Trim strings and replace null markers with null. Raise if a feed column is missing."""
    if missing_columns := [name for name in feed.columns if name not in raw.columns]:
        raise MissingColumnsError(
            f"the {feed.name} feed lacks {', '.join(missing_columns)}"
        )
    string_columns = (name for name, dtype in raw.dtypes if dtype == "string")
    return raw.withColumns(
        {name: clean_column(name, rules.missing_words) for name in string_columns}
    )


def filter_complete_rows(
    raw: DataFrame, feed: Feed, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned rows that have all required values, keeping duplicates and arrival times."""
    return with_pushdown_barrier(clean_values(raw, feed, rules)).dropna(
        subset=feed.required
    )


def clean_feed(
    raw: DataFrame, feed: Feed, rules: ReadingRules = DEFAULT_RULES
) -> DataFrame:
    """Return complete rows as cleaned strings, deduplicated regardless of arrival time."""
    return filter_complete_rows(raw.drop(RECEIVED_AT), feed, rules).distinct()


def cast_to_schema(
    df: DataFrame,
    feed: Feed,
    *passthrough_columns: str,
    rules: ReadingRules = DEFAULT_RULES,
) -> DataFrame:
    """Cast cleaned rows to the feed schema, plus ``TYPE_VIOLATIONS`` and passthrough columns."""
    parsers = _PARSERS | ({"date": parse_any_date} if rules.free_form_dates else {})
    parsed_columns = {f.name: parsers[f.type](f.name) for f in _get_parsed_fields(feed)}
    if parsed_columns:
        df = with_pushdown_barrier(df.withColumns(parsed_columns)).dropna(
            subset=list(parsed_columns)
        )
    int_fields = (
        field for field in get_validated_fields(feed) if field.type != "string"
    )
    int_columns = {
        field.name: parse_integer(field.name, field.type) for field in int_fields
    }
    select_exprs = (
        f"typed_{name} AS {name}" if name in int_columns else name
        for name in feed.columns
    )
    typed_df = df.withColumns(
        {f"typed_{name}": expr for name, expr in int_columns.items()}
    )
    return typed_df.selectExpr(
        *select_exprs, _type_violations_sql(feed), *passthrough_columns
    )


def load(raw: DataFrame, feed: Feed, rules: ReadingRules = DEFAULT_RULES) -> DataFrame:
    """Clean and cast a feed and add ``TYPE_VIOLATIONS``, without checking constraints."""
    return cast_to_schema(clean_feed(raw, feed, rules), feed, rules=rules)


def to_loaded_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Project already typed rows to the output schema of ``load`` without changing their values."""
    int_columns = (
        field.name for field in get_validated_fields(feed) if field.type != "string"
    )
    typed_df = df.withColumns({f"typed_{name}": F.col(name) for name in int_columns})
    return typed_df.selectExpr(*feed.columns, _type_violations_sql(feed))


def load_where(raw: DataFrame, feed: Feed, condition: str) -> DataFrame:
    """Load the rows that match a selective filter. Only these are shuffled for deduplication."""
    complete_df = filter_complete_rows(raw.drop(RECEIVED_AT), feed).selectExpr(
        "*", "struct(*) AS _text"
    )
    return (
        with_pushdown_barrier(cast_to_schema(complete_df, feed, "_text"))
        .filter(condition)
        .distinct()
        .drop("_text")
    )


def is_parseable(feed: Feed) -> Column:
    """Return a predicate matching the cleaned rows that ``cast_to_schema`` keeps."""
    predicate = F.lit(True)
    for field in _get_parsed_fields(feed):
        predicate &= F.isnotnull(_PARSERS[field.type](field.name))
    return predicate


def load_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """Load all row versions with a valid key, keeping arrival times, for feeds that send updates."""
    typed_df = cast_to_schema(filter_complete_rows(raw, feed), feed, RECEIVED_AT)
    return typed_df.drop(TYPE_VIOLATIONS).dropna(subset=feed.table.key)


def get_latest_versions(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the last version received per key, breaking ties by ascending values, nulls first."""
    return first_per_key(df, [feed.table.key], [F.desc(RECEIVED_AT), *feed.columns[1:]])


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign unique surrogate keys to loaded order lines for a full table load."""
    columns = FEEDS["order_details"].columns
    return with_distinct_keys(lines_df.select(columns), ORDER_DETAILS.key, columns)


def with_next_line_ids(lines_df: DataFrame, existing: DataFrame | int) -> DataFrame:
    """Assign consecutive IDs in value order, starting after the existing lines or a given ID."""
    columns = FEEDS["order_details"].columns
    key = ORDER_DETAILS.key
    start_after = existing.select(key) if isinstance(existing, DataFrame) else existing
    return with_consecutive_keys(lines_df.select(columns), key, columns, start_after)


def get_validated_fields(feed: Feed) -> list[Field]:
    """Return the length-limited string and integer fields tracked in ``TYPE_VIOLATIONS``."""
    return [field for field in feed.fields if field.type not in _PARSERS]


def _get_parsed_fields(feed: Feed) -> list[Field]:
    return [field for field in feed.fields if field.type in _PARSERS]


def _type_violations_sql(feed: Feed) -> str:
    violation_exprs = {
        f.name: (
            f"IF(length({f.name}) > {f.width}, {f.name}, NULL)"
            if f.width
            else f"IF(typed_{f.name} IS NULL, {f.name}, NULL)"
        )
        for f in get_validated_fields(feed)
    }
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in violation_exprs.items()
    )
    has_violation = f"coalesce({', '.join(violation_exprs.values())}) IS NOT NULL"
    return f"IF({has_violation}, struct({struct_fields}), NULL) AS {TYPE_VIOLATIONS}"

"""Data quality reports to review before loading a delivery.

Each check takes raw feeds keyed by name and returns its results as a DataFrame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds.loading import (
    RECEIVED_AT,
    TYPE_VIOLATIONS,
    get_validated_fields,
    clean_values,
    load,
    load_where,
    is_parseable,
)
from tillhouse.functions.text import quoted_name
from tillhouse.operators.constraints import missing_parents, repeated_keys
from tillhouse.operators.frames import Frames, union_with_label, union_all
from tillhouse.schema import FEEDS, ORDER_DETAILS, Feed
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently

# The order line table's rules, plus the rule that excludes a loaded line from the sales fact.
_LINE_RULES = {**ORDER_DETAILS.rules, "amount_negative": "total_price < 0"}

# Foreign keys as (child feed, column, parent feed) tuples.
_FOREIGN_KEYS = [
    (name, column, parent)
    for name, feed in FEEDS.items()
    for column, parent in feed.table.foreign_keys.items()
]

# Aggregates over a column's cleaned values. The HyperLogLog sketch has a standard error of 0.8%.
_NULL_COUNT_SQL = "count(*) - count({column}) AS missing_rows"
_APPROX_DISTINCT_SQL = (
    "hll_sketch_estimate(hll_sketch_agg(string({column}), 14)) AS distinct_values"
)


def audit_feeds(feeds: Frames) -> DataFrame:
    """Count the input, incomplete, duplicate, unparseable and loaded rows in each feed."""
    return union_with_label(_map_feeds(feeds, _audit_feed), "feed")


def find_duplicate_keys(feeds: Frames) -> DataFrame:
    """Return the duplicate primary keys in each loaded feed, with their row counts."""
    keyed_feeds = {name: raw for name, raw in feeds.items() if FEEDS[name].has_key}
    keys_by_feed = {
        name: df.selectExpr(f"{FEEDS[name].table.key} AS key_value")
        for name, df in _map_feeds(keyed_feeds, load).items()
    }
    return repeated_keys(
        union_with_label(keys_by_feed, "feed").dropna(), ["feed", "key_value"]
    )


def find_orphan_keys(feeds: Frames) -> DataFrame:
    """Return the foreign key values that have no loaded parent row, with their row counts."""
    ids_by_feed = _map_feeds(
        {name: feeds[name] for name in FEEDS}, _extract_reference_ids
    )
    labels = ", ".join(
        f"struct('{name}' AS feed, '{column}' AS column_name)"
        for name, column, _ in _FOREIGN_KEYS
    )
    return (
        missing_parents(union_all(ids_by_feed.values()), "is_held")
        .withColumn("label", F.expr(f"array({labels})[reference]"))
        .select("label.*", "missing_id", "row_count")
    )


def count_missing_required_values(feeds: Frames) -> DataFrame:
    """Count the rows checked and the missing values for each required column."""
    return union_with_label(_map_feeds(feeds, _count_missing_required_values), "feed")


def profile_feeds(feeds: Frames) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    return union_with_label(_map_feeds(feeds, _profile_feed), "feed")


def find_line_rule_violations(raw_lines_df: DataFrame) -> DataFrame:
    """Return one row per loaded order line and violated rule."""
    feed = FEEDS["order_details"]
    rules_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in _LINE_RULES.items()
    )
    return (
        load_where(raw_lines_df, feed, " OR ".join(_LINE_RULES.values()))
        .selectExpr(f"explode(array({rules_sql})) AS rule_name", *feed.columns)
        .dropna(subset="rule_name")
    )


def find_type_violations(feeds: Frames) -> DataFrame:
    """Return one row per loaded value that is an invalid integer or exceeds its column width."""
    return union_with_label(_map_feeds(feeds, _find_type_violations), "feed")


def _map_feeds(
    feeds: Frames, transform: Callable[[DataFrame, Feed], DataFrame]
) -> Frames:
    """Transform the feeds concurrently so Spark analyzes their large query plans in parallel."""
    spark = next(iter(feeds.values())).sparkSession
    return run_concurrently(
        spark, lambda name: transform(feeds[name], FEEDS[name]), feeds
    )


def _audit_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    cleaned_df = clean_values(raw.drop(RECEIVED_AT), feed)
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in feed.required)
    return (
        cleaned_df.groupBy(*map(quoted_name, cleaned_df.columns))
        .agg(F.expr("count(*) AS _copies"))
        .select(
            "_copies",
            F.expr(f"{is_complete} AS complete"),
            is_parseable(feed).alias("parses"),
        )
        .selectExpr(
            "coalesce(sum(_copies), 0) AS rows_read",
            "coalesce(sum(_copies) FILTER (WHERE NOT complete), 0) AS incomplete",
            "coalesce(sum(_copies - 1) FILTER (WHERE complete), 0) AS repeated",
            "count_if(complete AND NOT parses) AS unparseable",
            "count_if(complete AND parses) AS rows_loaded",
        )
    )


def _extract_reference_ids(raw: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot a feed's foreign and primary key values; ``reference`` indexes ``_FOREIGN_KEYS``.

    The IDs are materialized first. Otherwise a single task would hold both the row text for
    deduplication and the per-ID counts in memory.
    """
    references = []
    for index, (child, column, parent) in enumerate(_FOREIGN_KEYS):
        if feed.name == child:
            references.append((index, column, False))
        if feed.name == parent:
            references.append((index, feed.table.key, True))
    ids_df = materialize(
        load(raw, feed).select(sorted({column for _, column, _ in references}))
    )
    stack_args = ", ".join(
        f"{index}, {column}, {is_parent}" for index, column, is_parent in references
    )
    return ids_df.selectExpr(
        f"stack({len(references)}, {stack_args}) AS (reference, missing_id, is_held)"
    )


def _count_missing_required_values(raw: DataFrame, feed: Feed) -> DataFrame:
    agg_exprs = ["count(*) AS rows_checked", _NULL_COUNT_SQL]
    return _aggregate_per_column(clean_values(raw, feed), feed.required, agg_exprs)


def _profile_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    cleaned_df = clean_values(raw.drop(RECEIVED_AT), feed)
    agg_exprs = ["count(*) AS rows_read", _NULL_COUNT_SQL, _APPROX_DISTINCT_SQL]
    return _aggregate_per_column(cleaned_df, cleaned_df.columns, agg_exprs)


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate multiple columns in a single scan and return one row per column."""
    summaries = (
        f"struct({', '.join(agg_exprs).format(column=quoted_name(column))})"
        for column in columns
    )
    summary_map = F.map_from_arrays(
        F.lit(list(columns)), F.expr(f"array({', '.join(summaries)})")
    )
    return (
        df.agg(summary_map.alias("by_name"))
        .selectExpr("explode(by_name) AS (column_name, summary)")
        .selectExpr("column_name", "summary.*")
    )


def _find_type_violations(raw: DataFrame, feed: Feed) -> DataFrame:
    stack_rows = [
        f"'{f.name}', '{'too_long' if f.width else 'not_whole_number'}', {TYPE_VIOLATIONS}.{f.name}"
        for f in get_validated_fields(feed)
    ]
    unpivot_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, problem, bad_text)"
    return (
        load_where(raw, feed, f"{TYPE_VIOLATIONS} IS NOT NULL")
        .selectExpr(unpivot_sql)
        .dropna()
    )

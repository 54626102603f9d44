"""Run streaming jobs on a landing zone with one subdirectory of Parquet files per input.

customers/, orders/, order_details/    raw feeds: string columns plus an arrival timestamp
typed_lines/                           rows of the order lines table
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds.loading import RECEIVED_AT
from tillhouse.schema import FEEDS, ORDER_DETAILS
from tillhouse.sources.store import Store
from tillhouse.streaming import feeds, sales
from tillhouse.streaming.batches import StreamOptions, read_file_stream


def _build_raw_schema(feed_name: str, *extra_columns: str) -> str:
    string_fields = (
        f"{name} string" for name in (*FEEDS[feed_name].columns, *extra_columns)
    )
    return ", ".join([*string_fields, f"{RECEIVED_AT} timestamp_ntz"])


INPUT_SCHEMAS = {
    "customers": _build_raw_schema("customers"),
    "orders": _build_raw_schema("orders"),
    "order_details": _build_raw_schema("order_details", "remark"),
    "typed_lines": ORDER_DETAILS.ddl,
}

# Maps each target table to the job that maintains it and that job's inputs.
JOBS = {
    feeds.LOADED_LINES: (feeds.load_lines, ["order_details"]),
    feeds.MATCHED_LINES: (feeds.match_lines_with_orders, ["order_details", "orders"]),
    "dim_customer": (feeds.upsert_customers, ["customers"]),
    "invoices": (sales.maintain_invoices, ["typed_lines"]),
    sales.DAILY_SALES: (sales.maintain_daily_sales, ["typed_lines"]),
}


def start_table_stream(
    table_name: str,
    landing_dir: str,
    store: Store,
    options: StreamOptions | None = None,
) -> StreamingQuery:
    """Start the streaming job that updates the given table from a landing zone."""
    job, inputs = JOBS[table_name]
    return job(
        *(read_landing_input(store.spark, landing_dir, name) for name in inputs),
        store,
        options,
    )


def read_landing_input(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read a landing zone input as a stream, which fails if a file lacks a column of its table."""
    columns = FEEDS.get(name, ORDER_DETAILS).columns
    return read_file_stream(
        spark, f"{landing_dir}/{name}", INPUT_SCHEMAS[name], required=columns
    )

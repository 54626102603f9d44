"""Queries that run the streaming jobs against a data folder.

Each replays the folder's tables in several micro-batches into a new store in the shared scratch
directory, and returns the resulting data once all input has been processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.numbering import get_max_key
from tillhouse.sources.data_folder import DataFolder
from tillhouse.streaming import feeds, sales
from tillhouse.streaming.batches import StreamOptions
from tillhouse.streaming.replay import replay_as_stream


def stream_load_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines loaded by the stream, deduplicated across micro-batches."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store()
    lines = replay_as_stream(spark, data.feed_path("order_details"))
    feeds.load_lines(
        lines, store, _build_per_core_stream_options(spark)
    ).awaitTermination()
    return store.snapshot()[feeds.LOADED_LINES]


def stream_lines_meet_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed lines left-joined to their orders, regardless of arrival order."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store()
    lines = replay_as_stream(spark, data.feed_path("order_details"))
    orders = replay_as_stream(spark, data.feed_path("orders"))
    options = _build_per_core_stream_options(spark)
    feeds.match_lines_with_orders(lines, orders, store, options).awaitTermination()
    return feeds.lines_with_orders(store.snapshot())


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after streaming upserts, with ``is_new`` flagging inserts."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store("dim_customer")
    feeds.upsert_customers(
        replay_as_stream(spark, data.feed_path("customers")), store
    ).awaitTermination()
    is_new = F.col("customer_key") > get_max_key(
        data.table("dim_customer"), "customer_key"
    )
    return store.snapshot()["dim_customer"].withColumn("is_new", is_new)


def stream_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices table built incrementally from streamed order lines."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store("orders")
    lines = replay_as_stream(spark, data.table_path("order_details"))
    sales.maintain_invoices(lines, store).awaitTermination()
    return store.snapshot()["invoices"]


def stream_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transactions and revenue aggregated incrementally from streamed order lines."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store("customers", "products", "orders")
    lines = replay_as_stream(spark, data.table_path("order_details"))
    sales.maintain_daily_sales(lines, store).awaitTermination()
    return store.snapshot()[sales.DAILY_SALES]


def _build_per_core_stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(state_partitions=spark.sparkContext.defaultParallelism)

"""Queries that clean, load and validate the delivery in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import checks, impact, loading, values
from tillhouse.operators.frames import union_with_label
from tillhouse.schema import FEEDS
from tillhouse.sources.data_folder import DataFolder


def clean_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines as cleaned strings, without incomplete or duplicate rows."""
    return loading.clean_feed(
        DataFolder(spark, data_dir).feed("order_details"), FEEDS["order_details"]
    )


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and exact amount of each parseable product price and line total."""
    price_columns = {"products": "price", "order_details": "total_price"}
    feeds = DataFolder(spark, data_dir).feeds(price_columns)
    raw_prices = {
        name: raw.selectExpr(f"{price_columns[name]} AS raw_text")
        for name, raw in feeds.items()
    }
    return values.with_amounts(
        union_with_label(raw_prices, "feed"), "raw_text", "amount"
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates, keeping only the orders whose date is in a supported format."""
    return values.with_dates(
        _read_raw_order_dates(spark, data_dir), "raw_text", "order_date"
    )


def rescue_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose dates fail strict parsing but can be parsed as free-form dates."""
    return values.with_rescued_dates(
        _read_raw_order_dates(spark, data_dir), "raw_text", "order_date"
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer feed as typed rows."""
    return _load_feed(spark, data_dir, "customers").select(FEEDS["customers"].columns)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product feed as typed rows with exact prices."""
    return _load_feed(spark, data_dir, "products").select(FEEDS["products"].columns)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed as typed rows with parsed dates."""
    return _load_feed(spark, data_dir, "orders").select(FEEDS["orders"].columns)


def load_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order line feed as typed rows with surrogate keys."""
    return loading.with_line_ids(_load_feed(spark, data_dir, "order_details"))


def assign_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic IDs to loaded lines, starting after the existing IDs."""
    existing_df = DataFolder(spark, data_dir).table("order_details")
    return loading.with_next_line_ids(
        _load_feed(spark, data_dir, "order_details"), existing_df
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received row for each customer ID."""
    feed = FEEDS["customers"]
    versions_df = loading.load_versions(
        DataFolder(spark, data_dir).feed(feed.name), feed
    )
    return loading.get_latest_versions(versions_df, feed).drop(loading.RECEIVED_AT)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, dropped at each stage, and loaded for each feed."""
    return checks.audit_feeds(DataFolder(spark, data_dir).feeds())


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys that occur in more than one loaded row."""
    keyed_feed_names = [name for name, feed in FEEDS.items() if feed.has_key]
    return checks.find_duplicate_keys(
        DataFolder(spark, data_dir).feeds(keyed_feed_names)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referenced customer, order and product IDs that have no loaded parent row."""
    return checks.find_orphan_keys(DataFolder(spark, data_dir).feeds())


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required feed column."""
    return checks.count_missing_required_values(DataFolder(spark, data_dir).feeds())


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded order lines with a non-positive quantity or a negative amount."""
    return checks.find_line_rule_violations(
        DataFolder(spark, data_dir).feed("order_details")
    )


def check_types_and_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed values that violate their column's type or width."""
    return checks.find_type_violations(DataFolder(spark, data_dir).feeds())


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count for each feed column."""
    return checks.profile_feeds(DataFolder(spark, data_dir).feeds())


def _load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return loading.load(DataFolder(spark, data_dir).feed(feed), FEEDS[feed])


def _read_raw_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_df = DataFolder(spark, data_dir).feed("orders")
    return orders_df.selectExpr("order_id", "order_date AS raw_text")

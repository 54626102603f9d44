"""Queries that run the batch jobs against a data folder.

Each query runs its job on a new store in the shared scratch folder and returns the published
result. The data folder itself is never modified.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds.rules import ReadingRules
from tillhouse.operators.constraints import constraint_report
from tillhouse.operators.frames import union_with_label, create_local_df
from tillhouse.plans import history, refresh, release
from tillhouse.plans.report_run import write_listings, write_reports
from tillhouse.plans.restate import apply_late_lines
from tillhouse.reports.sales import WarehouseSales
from tillhouse.schema import MONEY, MONEY_TOTAL, TABLES
from tillhouse.scratch import scratch_path
from tillhouse.sources.data_folder import DIMENSION_TABLES, SHOP_TABLES, DataFolder
from tillhouse.sources.store import Snapshot, Store
from tillhouse.warehouse.fact import denormalize_sales, read_fact

_AMOUNT_COLUMNS = {
    "order_details": "total_price",
    "invoices": "total_amount",
    "fact_sales": "sales_amount",
}
_LISTED_AMOUNTS = _AMOUNT_COLUMNS | {
    "products": "price",
    "sales_detail": "total_price",
}

# Parsing rules for a shop with customers in Namibia (NA is not null) and manually entered orders.
_CUSTOM_READING_RULES = ReadingRules(
    missing_words=("NULL", "null", "N/A", "#N/A"), free_form_dates=True
)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a store with only three dimensions, and describe all twelve."""
    store = DataFolder(spark, data_dir).scratch_store(*DIMENSION_TABLES)
    created_tables = refresh.create_tables(store)
    snapshot = store.snapshot()
    rows = [
        (name, name in created_tables, len(snapshot[name].columns), count)
        for name, count in snapshot.row_counts(TABLES).items()
    ]
    schema = "table_name string, created boolean, column_count int, row_count bigint"
    return create_local_df(spark, rows, schema)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer history and return each customer version with its sales totals."""
    data_folder = DataFolder(spark, data_dir)
    store = data_folder.scratch_store(*SHOP_TABLES)
    snapshot = history.write_customer_history(data_folder.feed("customers"), store)
    return history.sales_by_customer_version(snapshot)


def generate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one invoice per order that has lines, and return the invoices."""
    store = DataFolder(spark, data_dir).scratch_store("orders", "order_details")
    refresh.generate_invoices(store)
    return store.snapshot()["invoices"]


def merge_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers into the customer dimension and return the stored result."""
    store = DataFolder(spark, data_dir).scratch_store("customers", "dim_customer")
    return refresh.merge_dimension(store, "dim_customer")["dim_customer"]


def merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products into the product dimension and return the stored result."""
    store = DataFolder(spark, data_dir).scratch_store("products", "dim_product")
    return refresh.merge_dimension(store, "dim_product")["dim_product"]


def merge_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customer locations into the location dimension and return the stored result."""
    store = DataFolder(spark, data_dir).scratch_store("customers", "dim_location")
    return refresh.merge_dimension(store, "dim_location")["dim_location"]


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, starting from the folder's dimensions, and return the fact table."""
    return _build_refreshed_store(spark, data_dir, *DIMENSION_TABLES).snapshot()[
        "fact_sales"
    ]


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, then count the violations of each table's constraints."""
    return constraint_report(
        _build_refreshed_store(spark, data_dir, *DIMENSION_TABLES).snapshot()
    )


def late_lines_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, apply the feed's lines for existing orders, and report the changes."""
    raw_lines_df = DataFolder(spark, data_dir).feed("order_details")
    return apply_late_lines(raw_lines_df, _build_refreshed_store(spark, data_dir))


def business_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, write the thirty business reports from it, and count their rows."""
    counts = write_reports(
        _build_refreshed_store(spark, data_dir), scratch_path(spark, "reports")
    )
    return create_local_df(
        spark, list(counts.items()), "report string, row_count bigint"
    )


def fact_selective_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and aggregate four filtered reads of it.

    The filters are the latest month, the product with the most lines, the customer with the most
    lines, and the lowest source id.
    """
    snapshot = _build_refreshed_store(spark, data_dir).snapshot()
    fact_df = snapshot["fact_sales"]

    # New dimensions assign surrogate keys in id order, so the lowest key is also the lowest id.
    most_frequent_keys = (
        fact_df.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(1)
        .select(key)
        .scalar()
        for key in ("product_key", "customer_key")
    )
    month_and_source_df = fact_df.selectExpr(
        "coalesce(max(date_key) DIV 100, 0)", "min(source_id)"
    )
    month, source_id, product_key, customer_key = month_and_source_df.select(
        "*", *most_frequent_keys
    ).first()

    selections = {
        "date": read_fact(snapshot, date_keys=(month * 100 + 1, month * 100 + 31)),
        "product": read_fact(snapshot, product_key=product_key),
        "customer": read_fact(snapshot, customer_key=customer_key),
        "source": read_fact(snapshot, source_id=source_id),
    }
    measures = (
        "count(*) AS line_count",
        "sum(quantity) AS units",
        "sum(sales_amount) AS revenue",
    )
    totals = {
        name: sales_df.selectExpr(*measures) for name, sales_df in selections.items()
    }
    return union_with_label(totals, "selection")


def _build_refreshed_store(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> Store:
    store = DataFolder(spark, data_dir).scratch_store(*SHOP_TABLES, *dimensions)
    refresh.create_tables(store)
    refresh.refresh_warehouse(store, reinvoice=True)
    return store


def _compute_table_totals(
    snapshot: Snapshot, table_names: Iterable[str], amount_cols: Mapping[str, str]
) -> DataFrame:
    """Return the ``row_count`` and total ``amount`` of each table, including empty tables."""
    totals = {
        name: snapshot[name].selectExpr(
            "count(*) AS row_count",
            f"sum(CAST({amount_cols.get(name, 'NULL')} AS {MONEY})) AS amount",
        )
        for name in table_names
    }
    return union_with_label(totals, "table_name")


def _select_keys_and_amounts(
    snapshot: Snapshot, table_names: Iterable[str]
) -> DataFrame:
    """Return each row's primary key and amount, which is null for tables with no amount column."""
    dfs = {
        name: snapshot[name].selectExpr(
            f"{TABLES[name].key} AS key",
            f"CAST({_AMOUNT_COLUMNS.get(name, 'NULL')} AS {MONEY}) AS amount",
        )
        for name in table_names
    }
    return union_with_label(dfs, "table_name")

"""Read-only warehouse queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.sources.data_folder import DataFolder
from tillhouse.warehouse.dimensions import date_members, preview_dimension_changes
from tillhouse.warehouse.invoices import derive_invoices


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct order dates."""
    return date_members(DataFolder(spark, data_dir).table("orders"))


def dimension_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimension rows that a refresh would insert or update, plus any stale rows."""
    table_names = ("customers", "products", "dim_customer", "dim_product")
    return preview_dimension_changes(DataFolder(spark, data_dir).tables(table_names))

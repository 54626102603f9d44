"""Entry points that run the models on the operational tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import duplicates, forecast, segments
from tillhouse.reports.queries import load_folder_sales
from tillhouse.sources.data_folder import DataFolder


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a group of accounts linked by shared emails or phone numbers."""
    return duplicates.find_duplicate_groups(
        DataFolder(spark, data_dir).table("customers")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of four segments by recency, purchases and revenue."""
    return segments.customer_segments(load_folder_sales(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast units per category, holding out the last six months."""
    return forecast.backtest_demand(load_folder_sales(spark, data_dir))

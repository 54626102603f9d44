"""Access to a data folder, which stores each of the shop's tables as ``<name>.parquet``.

    feed_customers, feed_products, feed_orders, feed_order_details    raw landed feeds, as text
    db_customers, db_products, db_orders, db_order_details            the operational tables
    dw_dim_customer, dw_dim_product, dw_dim_location                  the current dimensions
    csv_files                                                         an archived CSV export
    manual_orders                                                     manual order entries, as text

The ``queries`` module of each package runs that package's jobs against a data folder.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import TABLES, WAREHOUSE_TABLES
from tillhouse.scratch import scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Store

SHOP_TABLES = ("customers", "products", "orders", "order_details")
DIMENSION_TABLES = ("dim_customer", "dim_product", "dim_location")


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to a data folder."""

    spark: SparkSession
    folder: str

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed without enforcing a schema, so that missing columns can be detected."""
        return self.spark.read.parquet(self.feed_path(name))

    def feeds(self, names: Iterable[str] = SHOP_TABLES) -> dict[str, DataFrame]:
        return run_concurrently(self.spark, self.feed, names)

    def manual_orders(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/manual_orders.parquet")

    def table(self, name: str) -> DataFrame:
        """Read an operational or dimension table with its declared schema."""
        return self.spark.read.schema(TABLES[name].ddl).parquet(self.table_path(name))

    def tables(self, names: Iterable[str] = SHOP_TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def csv_files(self) -> DataFrame:
        """Read the archived export as one ``file_path``, ``file_text``, ``file_name`` row per file."""
        reader = self.spark.read.schema("file_path string, file_text string")
        files = reader.parquet(f"{self.folder}/csv_files.parquet")
        return files.selectExpr("*", "substring_index(file_path, '/', -1) AS file_name")

    def scratch_store(self, *table_names: str) -> Store:
        """Create a store in the shared scratch folder and attach the named tables to it."""
        store = Store(self.spark, scratch_path(self.spark, "store"))
        if table_names:
            draft = store.draft()
            for name in table_names:
                draft.attach(TABLES[name], self.table_path(name))
            draft.publish()
        return store

    def feed_path(self, name: str) -> str:
        return f"{self.folder}/feed_{name}.parquet"

    def table_path(self, name: str) -> str:
        prefix = "dw" if name in WAREHOUSE_TABLES else "db"
        return f"{self.folder}/{prefix}_{name}.parquet"

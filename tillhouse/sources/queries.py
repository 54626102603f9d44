"""Entry points that run the connectors against a data folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import ORDER_DETAILS
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.database import Database


def database_append_and_read(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the order lines to a new database table and read back their IDs and amounts.

    ``database`` defaults to the one configured in the session, falling back to an embedded one.
    """
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    name = f"order_details_{uuid.uuid4().hex[:12]}"
    database.create(name, ORDER_DETAILS)
    database.append(name, DataFolder(spark, data_dir).table("order_details"))
    return database.read(
        name, ORDER_DETAILS.key, ["order_detail_id", "order_id", "total_price"]
    )

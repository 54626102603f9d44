"""SCD Type 2 customer history and point-in-time attribution of sales to customer versions.

The customer dimension is SCD Type 1, so a location change there also applies to past sales. These
tables preserve the historical values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds.loading import RECEIVED_AT, load_versions
from tillhouse.operators.frames import Frames, with_stage_boundary, union_all
from tillhouse.operators.merge import first_per_key
from tillhouse.schema import FEEDS
from tillhouse.warehouse.fact import IS_SALE

_VALUES = FEEDS["customers"].columns[1:]


def customer_versions(customers: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``version_no``, ``valid_from``, ``valid_to`` and customer attributes.

    A stored customer is version 1, with a null (unbounded) ``valid_from``. Each raw feed record that
    changes an attribute starts a new version; empty strings count as null. Records with the same
    arrival time are deduplicated first, so a customer's window has at most one row per arrival time.
    """
    updates = load_versions(raw_customers, FEEDS["customers"])
    updates = first_per_key(updates, ["customer_id", RECEIVED_AT], _VALUES)
    states = union_all([customers, updates]).selectExpr(
        "customer_id",
        f"CAST({RECEIVED_AT} AS timestamp_ntz) AS valid_from",
        f"struct({', '.join(f"nullif({name}, '') AS {name}" for name in _VALUES)}) AS state",
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    with_previous = states.withColumn("before", F.lag("state").over(customer_window))
    changes = with_previous.filter("NOT state <=> before")
    return changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(customer_window).alias("valid_to"),
        "state.*",
    )


def versioned_sales(tables: Frames, history: DataFrame) -> DataFrame:
    """Return each sale with its customer's ``version_no`` as of the start of the order date."""
    orders = tables["orders"].join(tables["customers"], "customer_id", "left_semi")
    orders = orders.join(
        with_stage_boundary(_join_versions_as_of(tables, history)),
        ["customer_id", "order_date"],
    )
    return (
        tables["order_details"]
        .filter(IS_SALE)
        .join(tables["products"], "product_id", "left_semi")
        .join(orders.drop("status"), "order_id")
    )


def _join_versions_as_of(tables: Frames, history: DataFrame) -> DataFrame:
    """Perform a window-based as-of join to avoid pairing a customer's orders with every version."""
    order_dates = tables["orders"].select("customer_id", "order_date").distinct()
    order_events = order_dates.withColumn(
        "valid_from", F.col("order_date").cast("timestamp_ntz")
    )
    events = union_all(
        [order_events, history.select("customer_id", "valid_from", "version_no")]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    as_of_version = F.max("version_no").over(customer_window).alias("version_no")
    return events.select("customer_id", "order_date", as_of_version).dropna(
        subset="order_date"
    )

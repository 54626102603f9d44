"""The five dimensions (SCD Type 1). Rows are never deleted and assigned keys never change."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key
from tillhouse.operators.frames import Frames, union_with_label
from tillhouse.operators.merge import (
    first_per_key,
    insert_missing,
    upsert,
    upsert_preview,
)


def customer_members(customers: DataFrame) -> DataFrame:
    """Map customers to dimension attributes. The source system has no region or customer type."""
    return customers.selectExpr(
        "customer_id AS customer_id_source",
        "concat(first_name, ' ', last_name) AS full_name",
        "email",
        "phone",
        "city",
        "string(NULL) AS region",
        "country",
        "'General' AS customer_type",
        "true AS is_active",
    )


def product_members(products: DataFrame) -> DataFrame:
    """Map products to dimension attributes."""
    return products.selectExpr(
        "product_id AS product_id_source",
        "product_name",
        "category",
        "price AS current_price",
        "true AS is_active",
    )


def date_members(orders: DataFrame) -> DataFrame:
    """Return one row per distinct order date, using the ISO week and the calendar year."""
    dates_df = orders.selectExpr("order_date AS full_date").dropna().distinct()
    return dates_df.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "day(full_date) AS day",
        "month(full_date) AS month",
        "date_format(make_date(2000, month(full_date), 15), 'MMMM') AS month_name",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        "weekofyear(full_date) AS week_of_year",
    )


def merge_customers(stored: DataFrame, customers: DataFrame) -> DataFrame:
    """Upsert customers into the customer dimension."""
    return upsert(
        stored, customer_members(customers), "customer_id_source", "customer_key"
    )


def merge_products(stored: DataFrame, products: DataFrame) -> DataFrame:
    """Upsert products into the product dimension."""
    return upsert(stored, product_members(products), "product_id_source", "product_key")


def merge_locations(stored: DataFrame, customers: DataFrame) -> DataFrame:
    """Insert new customer locations. A stored row with a non-null region matches no customer."""
    locations_df = customers.selectExpr("city", "string(NULL) AS region", "country")
    return insert_missing(stored, locations_df, locations_df.columns, "location_key")


def merge_dates(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Upsert order dates into the date dimension."""
    return upsert(stored, date_members(orders), "date_key")


def merge_sources(stored: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Upsert the source registry into the source dimension, reusing ``source_id`` as the key."""
    sources_df = first_per_key(
        data_sources, ["source_id"], ["source_type", "description"]
    )
    return upsert(stored, sources_df, "source_id")


class Dimension(NamedTuple):
    """A dimension's operational source table and merge function."""

    source: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]


DIMENSIONS = {
    "dim_customer": Dimension("customers", merge_customers),
    "dim_product": Dimension("products", merge_products),
    "dim_location": Dimension("customers", merge_locations),
    "dim_date": Dimension("orders", merge_dates),
    "dim_source": Dimension("data_sources", merge_sources),
}


def preview_dimension_changes(tables: Frames) -> DataFrame:
    """Return the customer and product rows that a refresh would insert, update or find stale."""
    customers = customer_members(tables["customers"])
    products = product_members(tables["products"])
    previews = {
        name: upsert_preview(
            tables[f"dim_{name}"], members, f"{name}_id_source", f"{name}_key"
        )
        for name, members in (("customer", customers), ("product", products))
    }
    return union_with_label(previews, "dimension")

"""Sales reports by product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percentage, ratio
from tillhouse.reports.sales import Sales
from tillhouse.scratch import checkpoint_df

_UNITS_AND_REVENUE = (
    "product_name",
    "units AS unidades_vendidas",
    "revenue AS ingreso_total",
)


def top_products(sales: Sales, count: int = 5) -> DataFrame:
    """Return the top products by units sold, breaking ties by name."""
    return _get_best_sellers(sales.totals("product_name"), count).drop("ingreso_total")


def top_products_latest_year(sales: Sales, count: int = 5) -> DataFrame:
    """Return the best sellers of the latest year with orders; empty if that year has no sales."""
    return _get_best_sellers(
        sales.totals("product_name", where=sales.in_latest_year()), count
    )


def product_revenue(sales: Sales) -> DataFrame:
    """Return all products with sales, by descending revenue."""
    products = sales.totals("product_name").selectExpr(
        "product_name", "revenue AS ingreso_total"
    )
    return products.orderBy(F.desc("ingreso_total"), "product_name")


def slow_moving_products(sales: Sales) -> DataFrame:
    """Return all products with sales, by ascending units sold."""
    products = sales.totals("product_name").selectExpr(*_UNITS_AND_REVENUE)
    return products.orderBy("unidades_vendidas", "ingreso_total", "product_name")


def product_demand(sales: Sales, product_name: str) -> DataFrame:
    """Return monthly units and revenue for products that exactly match ``product_name``."""
    return (
        sales.of_product(product_name)
        .totals("year", "month")
        .selectExpr(
            "year", "month", "units AS unidades_vendidas", "revenue AS ingreso_mensual"
        )
        .orderBy("year", "month")
    )


def product_avg_price(sales: Sales) -> DataFrame:
    """Return each product's average unit selling price, not weighted by quantity."""
    avg_price = ratio(F.col("unit_price_sum"), F.col("line_count")).alias(
        "precio_promedio_venta"
    )
    products = sales.totals("product_name").select("product_name", avg_price)
    return products.orderBy(F.desc("precio_promedio_venta"), "product_name")


def product_seasonality(sales: Sales) -> DataFrame:
    """Return units sold per product and month of year, aggregated across all years."""
    group_cols = ("product_name", "month")
    return (
        sales.totals(*group_cols)
        .selectExpr(*group_cols, "units AS unidades_vendidas")
        .orderBy(*group_cols)
    )


def best_seller_seasonality(sales: Sales, count: int = 5) -> DataFrame:
    """Compare each best seller's monthly distribution of units with that of all products."""
    monthly_units_sql = ", ".join(
        f"sum(IF(month = {month}, units, 0))" for month in range(1, 13)
    )
    # The rollup adds the all-product totals as an extra row, so sales are scanned only once.
    top_with_total = (
        sales.totals("product_name", "month")
        .rollup("product_name")
        .agg(
            F.expr("grouping_id() = 1 AS is_total"),
            F.expr("sum(units) AS all_units"),
            F.expr(f"array({monthly_units_sql}) AS by_month"),
        )
        .orderBy(F.desc("is_total"), F.desc("all_units"), "product_name")
        .limit(count + 1)
    )
    overall_share = F.max(F.expr("IF(is_total, share_pct, NULL)")).over(
        Window.partitionBy("position")
    )
    return (
        top_with_total.selectExpr("*", "posexplode(by_month) AS (position, units)")
        .withColumn("share_pct", percentage(F.col("units"), F.col("all_units")))
        .withColumn("overall_share_pct", overall_share)
        .filter("NOT is_total")
        .selectExpr(
            "product_name",
            "position + 1 AS month",
            "units",
            "share_pct",
            "overall_share_pct",
        )
    )


def stock_rotation(sales: Sales, lookback_days: int = 365) -> DataFrame:
    """Return inventory turnover (recent units sold / stock) per product, including unsold ones.

    Recent units cover the ``lookback_days`` days ending on the latest sale date. Products are
    grouped by ID rather than name.
    """
    last_sale_dates = checkpoint_df(
        sales.totals("product_id").select("product_id", "last_sale_date")
    )
    cutoff_date = last_sale_dates.agg(
        F.date_sub(F.max("last_sale_date"), lookback_days)
    ).scalar()
    recent_totals = sales.totals("product_id", where=F.col("full_date") > cutoff_date)
    return (
        sales.tables["products"]
        .join(last_sale_dates, "product_id", "left")
        .join(recent_totals.select("product_id", "units"), "product_id", "left")
        .selectExpr(
            "product_id",
            "product_name",
            "stock",
            "last_sale_date",
            "nvl(units, 0) AS recent_units",
        )
        .withColumn(
            "rotation",
            ratio(F.col("recent_units"), F.expr("IF(stock > 0, stock, NULL)")),
        )
    )


def _get_best_sellers(totals: DataFrame, count: int) -> DataFrame:
    products = totals.selectExpr(*_UNITS_AND_REVENUE)
    return products.orderBy(F.desc("unidades_vendidas"), "product_name").limit(count)

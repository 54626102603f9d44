"""Sales reports by product category. Uncategorized products form their own group.

Window functions run over category totals, which stay small regardless of sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent_change, percentage
from tillhouse.reports.sales import Sales
from tillhouse.schema import MONEY, MONEY_TOTAL


def category_gap(sales: Sales) -> DataFrame:
    """Return categories by descending revenue, with the difference from the previous category."""
    sort_order = (F.desc("ventas_categoria"), "category")
    revenue_diff = F.col("ventas_categoria") - F.lag("ventas_categoria").over(
        Window.orderBy(*sort_order)
    )
    return (
        sales.totals("category")
        .selectExpr("category", "revenue AS ventas_categoria")
        .withColumn("diferencia_vs_categoria_anterior", revenue_diff.cast(MONEY_TOTAL))
        .orderBy(*sort_order)
    )


def category_share(sales: Sales) -> DataFrame:
    """Return each category's revenue and its percentage of total revenue."""
    total_revenue = F.sum("total_categoria").over(Window.partitionBy())
    return (
        sales.totals("category")
        .selectExpr("category", "revenue AS total_categoria")
        .withColumn(
            "porcentaje_del_total", percentage(F.col("total_categoria"), total_revenue)
        )
        .orderBy(F.desc("total_categoria"), "category")
    )


def category_same_month_last_year(sales: Sales) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous year."""
    group_cols = ("category", "year", "month")
    previous_year_window = (
        Window.partitionBy("category", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        sales.totals(*group_cols)
        .select(
            *group_cols,
            "revenue",
            F.max("revenue").over(previous_year_window).alias("revenue_last_year"),
        )
        .withColumn(
            "growth_pct", percent_change(F.col("revenue"), F.col("revenue_last_year"))
        )
    )


def approx_sale_percentiles(sales: Sales, sketch_size: int = 8192) -> DataFrame:
    """Return the approximate p50, p90 and p99 sale amounts per category.

    The KLL sketch stores integer cents rather than floats, so each estimate is an actual sale
    amount. At the default size, the normalized rank error within a category is below 0.04% with
    99% confidence.
    """
    sketch_expr = (
        f"kll_sketch_agg_bigint(bigint(sales_amount * 100), {sketch_size}) AS cents"
    )
    percentile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS {MONEY}) AS p{percentile}"
        for percentile in (50, 90, 99)
    )
    return (
        sales.lines("category")
        .groupBy("category")
        .agg(F.expr("count(*) AS line_count"), F.expr(sketch_expr))
        .selectExpr("category", "line_count", *percentile_exprs)
    )

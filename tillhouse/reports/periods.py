"""Sales reports by time period. Periods without sales are omitted.

Window functions run over period totals, so their input is bounded by the number of periods
rather than by sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent_change
from tillhouse.reports.sales import Sales
from tillhouse.schema import MONEY_TOTAL


def sales_by_day(sales: Sales) -> DataFrame:
    """Return transaction count and revenue per day."""
    return _aggregate_by_period(sales, "full_date")


def sales_by_month(sales: Sales) -> DataFrame:
    """Return transaction count and revenue per calendar month."""
    return _aggregate_by_period(sales, "year", "month")


def sales_by_year(sales: Sales) -> DataFrame:
    """Return transaction count and revenue per year."""
    return _aggregate_by_period(sales, "year")


def monthly_trend(sales: Sales) -> DataFrame:
    """Return monthly revenue, including each month's quarter."""
    period_cols = ("year", "quarter", "month")
    return (
        sales.totals(*period_cols)
        .selectExpr(*period_cols, "revenue AS ventas_mes")
        .orderBy(*period_cols)
    )


def peak_months(sales: Sales, count: int = 5) -> DataFrame:
    """Return the top months by revenue, breaking ties by earliest month."""
    monthly_revenue = sales.totals("year", "month").selectExpr(
        "year", "month", "revenue AS ventas_mes"
    )
    return monthly_revenue.orderBy(F.desc("ventas_mes"), "year", "month").limit(count)


def revenue_year_to_date(sales: Sales) -> DataFrame:
    """Return monthly revenue with a year-to-date running total."""
    ytd_revenue = F.sum("revenue").over(Window.partitionBy("year").orderBy("month"))
    return (
        sales.totals("year", "month")
        .select("year", "month", "revenue", ytd_revenue.cast(MONEY_TOTAL))
        .toDF("year", "month", "ingreso_mes", "ingreso_acumulado_anual")
        .orderBy("year", "month")
    )


def period_growth(sales: Sales, *period_cols: str) -> DataFrame:
    """Return ``line_count``, ``revenue``, ``previous_revenue`` and ``growth_pct`` per period.

    Each period is compared with the most recent earlier period that has sales, even across gaps
    and year boundaries.
    """
    return (
        sales.totals(*period_cols)
        .select(*period_cols, "line_count", "revenue")
        .withColumn(
            "previous_revenue", F.lag("revenue").over(Window.orderBy(*period_cols))
        )
        .withColumn(
            "growth_pct", percent_change(F.col("revenue"), F.col("previous_revenue"))
        )
        .orderBy(*period_cols)
    )


def monthly_growth(sales: Sales) -> DataFrame:
    """Return month-over-month revenue growth as a percentage."""
    aliases = ("total_ventas_mes", "ventas_mes_anterior", "crecimiento_pct_mensual")
    return _compute_aliased_growth(sales, ("year", "month"), aliases)


def quarterly_growth(sales: Sales) -> DataFrame:
    """Return quarter-over-quarter revenue growth as a percentage."""
    aliases = (
        "total_ventas_trimestre",
        "ventas_trimestre_anterior",
        "crecimiento_pct_trimestral",
    )
    return _compute_aliased_growth(sales, ("year", "quarter"), aliases)


def yearly_growth(sales: Sales) -> DataFrame:
    """Return year-over-year revenue growth as a percentage."""
    aliases = ("total_ventas", "ventas_anio_anterior", "crecimiento_porcentual")
    return _compute_aliased_growth(sales, ("year",), aliases)


def _aggregate_by_period(sales: Sales, *period_cols: str) -> DataFrame:
    measures = ("line_count AS total_transacciones", "revenue AS total_ventas")
    return (
        sales.totals(*period_cols)
        .selectExpr(*period_cols, *measures)
        .orderBy(*period_cols)
    )


def _compute_aliased_growth(
    sales: Sales, period_cols: tuple[str, ...], aliases: tuple[str, ...]
) -> DataFrame:
    return (
        period_growth(sales, *period_cols)
        .drop("line_count")
        .toDF(*period_cols, *aliases)
    )

"""Sales reports by location. Sales are attributed to the customer's current location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.reports.sales import Sales


def sales_by_location(sales: Sales) -> DataFrame:
    """Return units and revenue per country, region and city. Nulls are labelled after grouping."""
    return (
        sales.totals("country", "region", "city")
        .selectExpr(
            "coalesce(country, 'SinPais') AS country",
            "coalesce(region, 'SinRegion') AS region",
            "coalesce(city, 'SinCiudad') AS city",
            "units AS volumen_unidades",
            "revenue AS ingreso_total",
        )
        .orderBy(F.desc("ingreso_total"), "country", "region", "city")
    )


def region_performance(sales: Sales) -> DataFrame:
    """Return regions and cities by descending revenue. Missing regions fall back to the country."""
    return (
        sales.totals("region_or_country", "city")
        .selectExpr(
            "region_or_country AS region_analitica",
            "city",
            "revenue AS ingreso_total",
            "units AS unidades_vendidas",
        )
        .orderBy(F.desc("ingreso_total"), "region_analitica", "city")
    )


def top_products_by_country_year(sales: Sales, count: int = 5) -> DataFrame:
    """Return the top products by units sold per country and year, breaking ties by name.

    Spark applies the rank limit within each task before the shuffle, so skew toward one country
    is cheap to handle.
    """
    rank_window = Window.partitionBy("country", "year").orderBy(
        F.desc("units"), "product_name"
    )
    return (
        sales.totals("country", "year", "product_name")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= count)
        .select("country", "year", "rank_no", "product_name", "units", "revenue")
    )

"""Sales reports by customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percentage, ratio
from tillhouse.operators.numbering import with_running_total
from tillhouse.reports.sales import Sales
from tillhouse.schema import MONEY_TOTAL


def top_customers(sales: Sales, count: int = 5) -> DataFrame:
    """Return the top customers by purchase count, breaking ties by full name."""
    customers = sales.totals("full_name").selectExpr(
        "full_name", "line_count AS numero_compras"
    )
    return customers.orderBy(F.desc("numero_compras"), "full_name").limit(count)


def customer_revenue(sales: Sales) -> DataFrame:
    """Return units and revenue for each customer with sales, by descending revenue."""
    return (
        sales.totals("full_name")
        .selectExpr(
            "full_name", "units AS volumen_comprado", "revenue AS ingreso_generado"
        )
        .orderBy(F.desc("ingreso_generado"), "full_name")
    )


def customer_avg_units(sales: Sales) -> DataFrame:
    """Return each customer's average quantity per sale."""
    return _mean_per_sale(sales, "units", "promedio_productos_por_transaccion")


def customer_avg_sale(sales: Sales) -> DataFrame:
    """Return each customer's average sale amount."""
    return _mean_per_sale(sales, "revenue", "promedio_venta_por_cliente")


def top_customer_share(sales: Sales, count: int = 5) -> DataFrame:
    """Return the top customers' percentage of total revenue, grouping by key rather than name."""
    # The rollup adds the grand total as an extra row, so sales are scanned only once.
    customer_rollup = sales.totals("customer_key").rollup("customer_key")
    top_with_total = (
        customer_rollup.agg(
            F.expr("grouping_id() = 1 AS is_total"), F.expr("sum(revenue) AS revenue")
        )
        .orderBy(F.desc("is_total"), F.desc("revenue"))
        .limit(count + 1)
    )
    top_revenue, total_revenue = (
        F.expr(f"sum(revenue) FILTER (WHERE {c})") for c in ("NOT is_total", "is_total")
    )
    return top_with_total.agg(
        percentage(top_revenue, total_revenue).alias(f"porcentaje_top_{count}_clientes")
    )


def customer_concentration(sales: Sales) -> DataFrame:
    """Rank customers by revenue and add the cumulative share, breaking ties by lowest ID."""
    revenues = sales.totals("customer_id").select("customer_id", "revenue")
    ranked = with_running_total(revenues, "revenue", [F.desc("revenue"), "customer_id"])
    return ranked.select(
        "customer_id",
        "rank_no",
        "revenue",
        F.col("running_total").cast(MONEY_TOTAL).alias("cumulative_revenue"),
        percentage(F.col("running_total"), F.col("grand_total")).alias(
            "cumulative_pct"
        ),
    )


def sales_by_segment(sales: Sales) -> DataFrame:
    """Return transaction count, units and revenue per customer country and customer type."""
    return (
        sales.totals("customer_country", "customer_type")
        .selectExpr(
            "coalesce(customer_country, 'SinPais') AS pais",
            "coalesce(customer_type, 'SinTipo') AS tipo_cliente",
            "line_count AS transacciones",
            "units AS unidades",
            "revenue AS ingreso_total",
        )
        .orderBy(F.desc("ingreso_total"), "pais", "tipo_cliente")
    )


def _mean_per_sale(sales: Sales, measure: str, output_col: str) -> DataFrame:
    mean = ratio(F.col(measure), F.col("line_count")).alias(output_col)
    return (
        sales.totals("full_name")
        .select("full_name", mean)
        .orderBy(F.desc(output_col), "full_name")
    )

"""Top-level sales metrics and load validation listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percentage, ratio
from tillhouse.operators.frames import Frames
from tillhouse.reports.sales import Sales
from tillhouse.schema import MONEY_TOTAL
from tillhouse.warehouse.fact import IS_SALE


def total_sales(sales: Sales) -> DataFrame:
    """Return total revenue, which is null if there are no sales."""
    return sales.totals().selectExpr("revenue AS total_ventas_global")


def avg_sale_per_line(sales: Sales) -> DataFrame:
    """Return the average sale amount per order line."""
    mean = ratio(F.col("revenue"), F.col("line_count"))
    return sales.totals().select(mean.alias("promedio_venta_por_transaccion"))


def total_invoiced(sales: Sales) -> DataFrame:
    """Return the total invoiced amount. It is net of refunds, so can be below ``total_sales``."""
    return sales.invoiced_amounts().selectExpr("sum(amount) AS total_ventas_facturadas")


def revenue_by_order_status(sales: Sales) -> DataFrame:
    """Break down each year's revenue by order status.

    Other reports do not filter on status, so this shows how much cancelled and returned orders
    contribute to them. Statuses are trimmed and lowercased; empty values become null.
    """
    status_expr = "nullif(lower(trim(status)), '') AS status"
    statuses = sales.tables["orders"].selectExpr("order_id", status_expr)
    yearly_revenue = F.sum("revenue").over(Window.partitionBy("year"))
    return (
        sales.orders("year")
        .join(statuses, "order_id")
        .groupBy("year", "status")
        .agg(
            F.expr("count(*) AS order_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .withColumn("share_pct", percentage(F.col("revenue"), yearly_revenue))
        .orderBy("year", "status")
    )


def sales_detail(tables: Frames) -> DataFrame:
    """Return order lines, including refunds, with their customer, product, date and status."""
    orders = tables["orders"].join(tables["customers"], "customer_id")
    return (
        tables["order_details"]
        .join(tables["products"], "product_id")
        .join(orders, "order_id")
        .select(
            "order_id",
            "first_name",
            "last_name",
            "product_name",
            "quantity",
            "total_price",
            "order_date",
            "status",
        )
    )


def invoice_listing(tables: Frames) -> DataFrame:
    """Return the stored invoices that have a matching order."""
    invoices = tables["invoices"]
    return invoices.join(tables["orders"], "order_id", "left_semi").select(
        invoices.columns
    )


def invoice_reconciliation(tables: Frames) -> DataFrame:
    """Break down each month's invoiced total into revenue, refunds and other excluded lines.

    ``other_excluded`` covers lines that lack a positive quantity, a product or a customer.
    ``differing_invoices`` counts orders whose invoiced amount differs from their revenue.
    """
    products = tables["products"].selectExpr("product_id", "true AS has_product")
    customers = tables["customers"].selectExpr("customer_id", "true AS has_customer")
    order_totals = (
        tables["order_details"]
        .join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.expr("sum(total_price) AS invoiced"),
            F.expr("sum(least(total_price, 0)) AS refunds"),
            F.expr(f"sum(IF({IS_SALE} AND has_product, total_price, 0)) AS sellable"),
        )
        .join(tables["orders"], "order_id")
        .join(customers, "customer_id", "left")
        .withColumn("revenue", F.expr("IF(has_customer, sellable, 0)"))
    )
    group_cols = (
        F.expr("year(order_date) AS year"),
        F.expr("month(order_date) AS month"),
    )
    sum_exprs = (
        F.expr(f"CAST(sum({name}) AS {MONEY_TOTAL}) AS {name}")
        for name in ("invoiced", "revenue", "refunds")
    )
    return (
        order_totals.groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS invoice_count"),
            *sum_exprs,
            F.expr(
                f"CAST(sum(invoiced - revenue - refunds) AS {MONEY_TOTAL}) AS other_excluded"
            ),
            F.expr("count_if(invoiced <> revenue) AS differing_invoices"),
        )
        .orderBy("year", "month")
    )

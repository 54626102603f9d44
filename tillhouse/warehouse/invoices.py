"""Invoices: one per order with at least one line, using the order date as the invoice date.

An invoice sums every line of its order, including refunds, so invoice totals can be lower than
totals from the sales fact table, which excludes refunds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.numbering import with_consecutive_keys
from tillhouse.schema import MONEY


def invoice_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute invoices without IDs, pre-aggregating lines to avoid join skew from large orders."""
    totals = lines.groupBy("order_id").agg(F.expr("sum(total_price) AS total"))
    return totals.join(orders, "order_id").selectExpr(
        "order_id",
        "order_date AS invoice_date",
        f"CAST(total AS {MONEY}) AS total_amount",
    )


def derive_invoices(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the full invoices table, assigning IDs from 1 by ascending order ID."""
    return with_consecutive_keys(
        invoice_totals(orders, lines), "invoice_id", ["order_id"]
    )


def restate_invoices(
    invoices: DataFrame, orders: DataFrame, new_lines: DataFrame, max_id: int
) -> DataFrame:
    """Return the invoices to upsert for new order lines, each with its ``previous_amount``.

    Existing invoices keep their IDs and are updated incrementally, so earlier lines are not reread.
    New invoices get unique IDs above ``max_id``. The result is already materialized.
    """
    existing = invoices.selectExpr(
        "order_id", "invoice_id", "total_amount AS previous_amount"
    )
    deltas = invoice_totals(orders, new_lines).join(existing, "order_id", "left")
    return with_consecutive_keys(deltas, "spare_id", after=max_id).selectExpr(
        "coalesce(invoice_id, spare_id) AS invoice_id",
        "order_id",
        "invoice_date",
        f"CAST(coalesce(previous_amount, 0) + total_amount AS {MONEY}) AS total_amount",
        "previous_amount",
    )

"""Streaming jobs that join typed order lines to the orders in the store.

A line updates its order's totals however late it arrives. Running totals are read from the store,
so these jobs need neither a watermark nor streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.plans.restate import stage_invoice_changes
from tillhouse.reports.periods import sales_by_day
from tillhouse.reports.sales import OperationalSales
from tillhouse.schema import INVOICES, MONEY_TOTAL
from tillhouse.sources.store import Draft, Store
from tillhouse.streaming.batches import StreamOptions, publish_batches

DAILY_SALES = "sales_by_day"


def maintain_invoices(
    lines: DataFrame, store: Store, options: StreamOptions | None = None
) -> StreamingQuery:
    """Apply incoming order lines to the store's invoices, preserving existing invoice ids."""
    store.create_missing({INVOICES.name: INVOICES.ddl})

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        stage_invoice_changes(draft, batch_df, KeyRanges.around(batch_df, "order_id"))

    return publish_batches(lines, store, INVOICES.name, stage_batch, options)


def maintain_daily_sales(
    lines: DataFrame, store: Store, options: StreamOptions | None = None
) -> StreamingQuery:
    """Add incoming order lines to the transaction and revenue totals in ``sales_by_day``."""
    schema = f"full_date date, total_transacciones bigint, total_ventas {MONEY_TOTAL}"
    store.create_missing({DAILY_SALES: schema})

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        tables = {
            "customers": draft["customers"],
            "products": draft["products"],
            "orders": draft["orders"].filter(
                KeyRanges.around(batch_df, "order_id").hold("order_id")
            ),
            "order_details": batch_df,
        }
        batch_totals_df = sales_by_day(OperationalSales(tables))
        by_day = batch_totals_df.unionByName(draft[DAILY_SALES]).groupBy("full_date")
        totals_df = by_day.agg(
            F.expr("sum(total_transacciones) AS total_transacciones"),
            F.expr(f"CAST(sum(total_ventas) AS {MONEY_TOTAL}) AS total_ventas"),
        )
        draft.replace(DAILY_SALES, totals_df)

    return publish_batches(lines, store, DAILY_SALES, stage_batch, options)

"""Apply late-arriving order lines to orders that have already been invoiced and reported."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds.loading import with_next_line_ids
from tillhouse.feeds.screening import QUARANTINE, screen
from tillhouse.functions.dates import date_key
from tillhouse.operators.frames import with_stage_boundary
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.schema import MONEY_TOTAL, TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Draft, Store
from tillhouse.warehouse.fact import (
    ORDER_SOURCES,
    build_incremental_fact_rows,
    read_fact,
)
from tillhouse.warehouse.invoices import restate_invoices


def apply_late_lines(
    raw_lines_df: DataFrame, store: Store, *, run_id: str | None = None
) -> DataFrame:
    """Add late-arriving lines to a refreshed store and restate only the affected records.

    Lines for existing orders and products are appended; the rest are quarantined. Restated invoices
    keep their ids, and new fact rows go into new files, so existing sales are not rewritten. Pass
    a ``run_id`` to prevent a retry from adding the lines twice.

    Returns one row per affected order: ``lines_added``, ``invoice_before``, ``invoice_after`` and
    the order's ``revenue_after`` in the fact table.
    """
    draft = store.draft()
    draft.require(TABLES)
    if run_id:
        draft.claim(run_id)
    validation = screen({"order_details": raw_lines_df}, stored=draft)
    draft.append(QUARANTINE, validation.rejected())
    new_lines_df, invoices_df, order_ranges = stage_new_lines(
        draft, validation.accepted("order_details")
    )
    invoice_date_key = date_key("invoice_date")
    date_range_df = invoices_df.agg(
        F.min(invoice_date_key).alias("first"), F.max(invoice_date_key).alias("last")
    ).fillna(0)
    fact_df = read_fact(draft.publish(), date_keys=date_range_df.first())
    return _build_restatement_report(
        new_lines_df, invoices_df, fact_df.filter(order_ranges.hold("order_id_source"))
    )


def stage_new_lines(
    draft: Draft, accepted_df: DataFrame
) -> tuple[DataFrame, DataFrame, KeyRanges]:
    """Apply new lines to the draft's order lines, invoices and fact table.

    The draft's dimensions must be up to date. Returns the lines with their assigned ids, the
    changed invoices and the key ranges covering the affected order ids.
    """
    lines_df = with_next_line_ids(accepted_df, draft.last_key("order_details"))
    order_ranges = KeyRanges.around(lines_df, "order_id")
    invoices_df = stage_invoice_changes(draft, lines_df, order_ranges)
    order_tables = (
        name for name in ("orders", "invoices", ORDER_SOURCES) if name in draft
    )
    pruned_dfs = {
        name: draft[name].filter(order_ranges.hold("order_id")) for name in order_tables
    }
    inserts = {
        "order_details": lines_df,
        "fact_sales": build_incremental_fact_rows(
            ChainMap(pruned_dfs, draft), lines_df, draft.last_key("fact_sales")
        ),
    }
    run_concurrently(
        draft.spark, lambda name: draft.append(name, inserts[name]), inserts
    )
    return lines_df, invoices_df, order_ranges


def stage_invoice_changes(
    draft: Draft, new_lines_df: DataFrame, order_ranges: KeyRanges
) -> DataFrame:
    """Upsert the draft's invoices for new lines within ``order_ranges``; return the changed ones."""
    pruned_dfs = (
        draft[name].filter(order_ranges.hold("order_id"))
        for name in ("invoices", "orders")
    )
    changed_df = restate_invoices(*pruned_dfs, new_lines_df, draft.last_key("invoices"))
    draft.upsert("invoices", changed_df, "order_id", order_ranges)
    return changed_df


def _build_restatement_report(
    lines_df: DataFrame, invoices_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    line_counts_df = lines_df.groupBy("order_id").agg(F.expr("count(*) AS lines_added"))
    revenue_df = (
        fact_df.withColumnRenamed("order_id_source", "order_id")
        .join(
            with_stage_boundary(line_counts_df.select("order_id")),
            "order_id",
            "left_semi",
        )
        .groupBy("order_id")
        .agg(F.expr("sum(sales_amount) AS revenue"))
    )
    return (
        line_counts_df.join(invoices_df, "order_id")
        .join(revenue_df, "order_id", "left")
        .selectExpr(
            "order_id",
            "lines_added",
            "previous_amount AS invoice_before",
            "total_amount AS invoice_after",
            f"CAST(coalesce(revenue, 0) AS {MONEY_TOTAL}) AS revenue_after",
        )
    )

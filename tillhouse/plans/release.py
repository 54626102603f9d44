"""Release quarantined orders and lines once their missing customers and products arrive."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds.screening import QUARANTINE, judge
from tillhouse.operators.frames import Frames, count_rows, union_all
from tillhouse.operators.merge import first_per_key
from tillhouse.plans.refresh import stage_dimension
from tillhouse.plans.restate import stage_new_lines
from tillhouse.schema import FEEDS, TABLES
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Draft, Store
from tillhouse.warehouse.dimensions import DIMENSIONS
from tillhouse.warehouse.fact import ORDER_SOURCES

log = logging.getLogger(__name__)


def release_quarantine(
    store: Store, customers_df: DataFrame, products_df: DataFrame
) -> dict[str, int]:
    """Insert missing parent rows, then release the quarantined orphans that reference them.

    Supplied rows are cast to the table schema and inserted without validation, skipping existing
    and unreferenced ids. An order is released once its customer exists, provided its id is unique,
    and a line once its order and product exist. Invoices, dimensions and the fact table are updated
    incrementally and keep their keys. All changes are published atomically, and no version is
    published if nothing is added. Returns the number of rows added to each of the four tables.
    """
    draft = store.draft()
    draft.require([*TABLES, QUARANTINE])
    quarantine_df = draft[QUARANTINE]
    orphans = quarantine_df.filter("reason = 'orphan'")
    supplied = {"customers": customers_df, "products": products_df}
    added_dfs = run_concurrently(
        store.spark,
        partial(_append_missing_parents, draft, supplied, orphans),
        supplied,
    )

    orders_df = _revalidate_orphans(draft, orphans, "orders")
    added_dfs["orders"] = orders_df.filter("reason IS NULL")
    draft.append("orders", added_dfs["orders"])
    lines_df = _revalidate_orphans(draft, orphans, "order_details")
    added_dfs["order_details"] = lines_df.filter("reason IS NULL")
    counts = count_rows(added_dfs)
    if not any(counts.values()):
        return counts

    if ORDER_SOURCES in draft:
        sources_df = first_per_key(
            draft["data_sources"], ["source_type"], ["source_id"]
        )
        draft.append(ORDER_SOURCES, added_dfs["orders"].join(sources_df, "source_type"))
    affected_dimensions = (
        name for name, dimension in DIMENSIONS.items() if counts.get(dimension.source)
    )
    run_concurrently(
        store.spark, lambda name: stage_dimension(draft, name), affected_dimensions
    )
    stage_new_lines(draft, added_dfs["order_details"])
    rejected_dfs = (df.filter("reason IS NOT NULL") for df in (orders_df, lines_df))
    draft.replace(
        QUARANTINE,
        union_all([quarantine_df.filter("reason <> 'orphan'"), *rejected_dfs]),
    )
    log.info(
        "version %d of %s adds %s", draft.publish().version, store.location, counts
    )
    return counts


def _append_missing_parents(
    draft: Draft, supplied: Frames, orphans: DataFrame, name: str
) -> DataFrame:
    table = TABLES[name]
    missing_keys_df = (
        orphans.select(table.key).distinct().join(draft[name], table.key, "left_anti")
    )
    parents_df = table.conform(supplied[name]).join(
        missing_keys_df, table.key, "left_semi"
    )
    return draft.append(name, first_per_key(parents_df, [table.key], table.columns[1:]))


def _revalidate_orphans(draft: Draft, orphans: DataFrame, name: str) -> DataFrame:
    feed = FEEDS[name]
    feed_orphans_df = orphans.filter(F.col("feed") == name).drop("reason")
    existing_keys = [draft[name].select(feed.table.key)] if feed.has_key else []
    parent_keys = {
        key: draft[parent].select(key)
        for key, parent in feed.table.foreign_keys.items()
    }
    return materialize(judge(feed_orphans_df, feed, existing_keys, parent_keys))

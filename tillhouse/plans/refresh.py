"""Create a store's tables and refresh the derived tables."""

import logging
from collections.abc import Iterable

from tillhouse.schema import TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Draft, Snapshot, Store
from tillhouse.warehouse.dimensions import DIMENSIONS
from tillhouse.warehouse.fact import rebuild_fact
from tillhouse.warehouse.invoices import derive_invoices
from tillhouse.warehouse.registry import build_source_rows

log = logging.getLogger(__name__)


def create_tables(store: Store) -> list[str]:
    """Create any missing tables in ``TABLES`` as empty tables and return their names."""
    return store.create_missing({name: table.ddl for name, table in TABLES.items()})


def generate_invoices(store: Store) -> int:
    """Rebuild the invoices from the stored orders and lines, and return the invoice count."""
    draft = store.draft()
    stage_invoices(draft)
    return log_row_counts(draft.publish(), ["invoices"])["invoices"]


def merge_dimension(store: Store, name: str) -> Snapshot:
    """Merge a dimension's source table into it. Keys are preserved, so the fact table stays valid."""
    draft = store.draft()
    stage_dimension(draft, name)
    return draft.publish()


def refresh_warehouse(store: Store, *, reinvoice: bool = False) -> int:
    """Atomically merge the five dimensions and rebuild the fact table; return its row count.

    If ``reinvoice`` is set, invoices are rebuilt in the same commit. An empty source registry is
    populated first, since every sale needs a source. Raises ``MissingTablesError`` if the store
    is missing a table.
    """
    draft = store.draft()
    draft.require(TABLES)
    if draft["data_sources"].isEmpty():
        draft.replace("data_sources", build_source_rows(draft["data_sources"]))
    stage_warehouse(draft, reinvoice=reinvoice)
    return log_row_counts(draft.publish(), ["fact_sales"])["fact_sales"]


def stage_invoices(draft: Draft) -> None:
    """Rebuild the draft's invoices from its orders and order lines."""
    draft.replace("invoices", derive_invoices(draft["orders"], draft["order_details"]))


def stage_dimension(draft: Draft, name: str) -> None:
    """Merge a dimension's source table into it and stage the result in the draft."""
    source_table, merge_fn = DIMENSIONS[name]
    draft.replace(name, merge_fn(draft[name], draft[source_table]))


def stage_warehouse(draft: Draft, *, reinvoice: bool) -> None:
    """Stage the dimensions concurrently, then rebuild the fact table from the staged tables."""

    def stage_table(name: str) -> None:
        if name == "invoices":
            stage_invoices(draft)
        else:
            stage_dimension(draft, name)

    run_concurrently(
        draft.spark, stage_table, ["invoices", *DIMENSIONS] if reinvoice else DIMENSIONS
    )
    draft.replace("fact_sales", rebuild_fact(draft))


def log_row_counts(snapshot: Snapshot, table_names: Iterable[str]) -> dict[str, int]:
    """Log and return the row counts of published tables."""
    counts = snapshot.row_counts(table_names)
    log.info(
        "version %d of %s holds %s", snapshot.version, snapshot.store.location, counts
    )
    return counts

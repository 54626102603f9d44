"""Write the full set of business reports or load listings."""

from collections.abc import Collection

from tillhouse.plans.refresh import log_row_counts
from tillhouse.reports.catalog import (
    DEFAULT_PRODUCT,
    LISTINGS,
    Grain,
    business_reports,
    get_grain_measures,
    reports_by_grain,
)
from tillhouse.reports.sales import WarehouseSales
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Store


def write_reports(
    store: Store, output_path: str, product_name: str = DEFAULT_PRODUCT
) -> dict[str, int]:
    """Write the thirty business reports from one warehouse snapshot, sharing aggregates by grain.

    ``output_path`` becomes a store with one table per report, so a rerun replaces them atomically.
    ``product_name`` selects the product for demand reporting. Returns each report's row count.
    """
    warehouse = WarehouseSales(store.snapshot())
    report_groups = reports_by_grain(product_name)
    draft = Store(store.spark, output_path).draft()

    def write_group(grain: Grain) -> None:
        sales = (
            warehouse.summarized(grain, get_grain_measures(grain))
            if grain
            else warehouse
        )

        def write_report(name: str) -> None:
            draft.replace(name, report_groups[grain][name](sales), dense=True)

        run_concurrently(store.spark, write_report, report_groups[grain])

    run_concurrently(store.spark, write_group, report_groups)
    return log_row_counts(draft.publish(), business_reports())


def write_listings(
    store: Store, output_path: str, names: Collection[str] = LISTINGS
) -> dict[str, int]:
    """Write full listings from one store snapshot and return their row counts.

    ``output_path`` becomes a store with one table per listing.
    """
    snapshot = store.snapshot()
    draft = Store(store.spark, output_path).draft()
    run_concurrently(
        store.spark, lambda name: draft.replace(name, LISTINGS[name](snapshot)), names
    )
    return log_row_counts(draft.publish(), names)

"""Test reports built from operational tables and a persisted warehouse against reference SQL."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_matches_sql, fetch_sql_rows
from tillhouse.plans.refresh import create_tables, refresh_warehouse
from tillhouse.plans.report_run import write_reports
from tillhouse.reports import (
    overview,
    queries,
    sql,
)
from tillhouse.reports.catalog import business_reports
from tillhouse.sources.data_folder import SHOP_TABLES, DataFolder
from tillhouse.sources.store import Store

STANDARD_REPORTS = business_reports()


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    store = DataFolder(spark, awkward_dir).scratch_store(*SHOP_TABLES)
    create_tables(store)
    refresh_warehouse(store, reinvoice=True)
    return store.snapshot()


def test_catalog_has_thirty_standard_reports():
    assert len(STANDARD_REPORTS) == 30


def test_written_reports_match_sql(spark, warehouse, awkward_dir, tmp_path):
    assert (
        write_reports(warehouse.store, str(tmp_path)).keys() == STANDARD_REPORTS.keys()
    )
    for name, report in Store(spark, str(tmp_path)).snapshot().items():
        assert_matches_sql(report, getattr(sql, name.upper()), awkward_dir)


def test_invoice_listing_excludes_orphaned_invoices(warehouse):
    tables = {**warehouse, "orders": warehouse["orders"].filter("order_id < 0")}
    assert [row[:2] for row in overview.invoice_listing(tables).collect()] == [(1, -7)]


def test_approx_percentiles_are_within_rank_tolerance(spark, sketched_dir):
    estimates = queries.approx_sale_percentiles(spark, sketched_dir)
    estimates_by_category = {row.category: row for row in estimates.collect()}
    amounts_by_category = dict(
        fetch_sql_rows(sql.SORTED_AMOUNTS_BY_CATEGORY, sketched_dir)
    )
    assert estimates_by_category.keys() == amounts_by_category.keys()
    for category, amounts in amounts_by_category.items():
        row, count = estimates_by_category[category], len(amounts)
        assert row.line_count == count
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )

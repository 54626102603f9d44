"""Test the feed queries against reference SQL."""

import pytest

from tests.support import (
    assert_close_count,
    assert_unique_positive_keys,
    assert_matches_sql,
    fetch_sql_rows,
)
from tillhouse.feeds import queries, sql


def test_loaded_order_details_have_unique_ids(spark, data_dir):
    order_details = queries.load_order_details(spark, data_dir)
    assert_matches_sql(
        order_details.drop("order_detail_id"), sql.LOADED_LINES_WITHOUT_IDS, data_dir
    )
    assert_unique_positive_keys(order_details, "order_detail_id")


def test_profile_is_exact_except_for_distinct_counts(spark, sketched_dir):
    actual = sorted(queries.approx_feed_profile(spark, sketched_dir).collect())
    expected = sorted(fetch_sql_rows(sql.EXACT_FEED_PROFILE, sketched_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for row, (*_, distinct_values) in zip(actual, expected):
        assert_close_count(row.distinct_values, distinct_values)


def test_only_rejected_dates_are_rescued(spark, awkward_dir):
    rescued_rows = queries.rescue_free_form_dates(spark, awkward_dir).collect()
    accepted_texts = {
        text for _, text, _ in fetch_sql_rows(sql.NORMALIZE_DATES, awkward_dir)
    }
    assert accepted_texts.isdisjoint(row.raw_text for row in rescued_rows)
    assert [
        str(row.order_date) for row in rescued_rows if row.order_id == "800004"
    ] == ["2025-01-05"]

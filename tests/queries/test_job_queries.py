"""Run the batch and streaming jobs on a data folder and compare results with reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_unique_positive_keys, assert_matches_sql
from tillhouse.feeds.values import with_rescued_dates
from tillhouse.functions.text import strip
from tillhouse.plans import queries as plans
from tillhouse.plans import sql as plans_sql
from tillhouse.streaming import queries as streaming
from tillhouse.streaming import sql as streaming_sql


def test_refreshed_fact_table_matches_sql(spark, data_dir):
    fact_sales = plans.refresh_warehouse(spark, data_dir)
    assert_matches_sql(
        fact_sales.drop("fact_sales_key"),
        plans_sql.REFRESHED_FACT_WITHOUT_KEYS,
        data_dir,
    )
    assert_unique_positive_keys(fact_sales, "fact_sales_key")


def test_constraint_check_reports_exactly_the_injected_violations(spark, awkward_dir):
    report = plans.check_store_constraints(spark, awkward_dir).collect()
    assert {row[:3]: row.violations for row in report if row.violations} == {
        ("orders", "foreign_key", "customer_id"): 1,
        ("order_details", "foreign_key", "order_id"): 1,
        ("order_details", "foreign_key", "product_id"): 1,
        ("order_details", "rule", "quantity_not_positive"): 2,
    }
    assert sum(row.kind == "primary_key" for row in report) == 12
    assert sum(row.kind == "foreign_key" for row in report) == 10


def test_streamed_invoices_match_sql(spark, data_dir):
    invoices = streaming.stream_invoices(spark, data_dir)
    expected_sql = streaming_sql.STREAMED_INVOICES_WITHOUT_IDS
    assert_matches_sql(invoices.drop("invoice_id"), expected_sql, data_dir)
    assert_unique_positive_keys(invoices, "invoice_id")


def test_streamed_customers_match_sql(spark, data_dir):
    customers = streaming.stream_dim_customer(spark, data_dir)
    masked_df = customers.withColumn(
        "customer_key", F.expr("IF(is_new, NULL, customer_key)")
    )
    assert_matches_sql(
        masked_df, streaming_sql.STREAMED_CUSTOMERS_WITHOUT_NEW_KEYS, data_dir
    )
    assert_unique_positive_keys(customers.filter("is_new"), "customer_key")

"""Test behaviour that matters at cluster scale: scan pruning, data skipping and skew handling.

The skewed tables are synthetic.
"""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    executed_plans,
    get_executed_plan,
    count_input_rows,
    sum_stage_metric,
)
from tillhouse.feeds import queries as feed_queries
from tillhouse.operators.frames import with_stage_boundary
from tillhouse.operators.numbering import with_consecutive_keys
from tillhouse.plans.refresh import create_tables, refresh_warehouse
from tillhouse.reports import customers, overview, periods, places, products, queries
from tillhouse.reports.sales import OperationalSales, WarehouseSales
from tillhouse.schema import FEEDS
from tillhouse.session import scoped_settings
from tillhouse.sources.data_folder import SHOP_TABLES, DataFolder
from tillhouse.sources.store import Store
from tillhouse.streaming.batches import read_file_stream
from tillhouse.streaming.feeds import match_lines_with_orders
from tillhouse.warehouse.fact import denormalize_sales, read_fact, rebuild_fact

LINE_COUNT = 60_000

# Simulate large tables: disable automatic broadcast joins and lower the AQE size thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def large_tables(spark):
    with scoped_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Build two months of sales where one customer, order and product each have a third of rows."""
    tables = {
        "customers": """SELECT id AS customer_id, 'A' AS first_name, string(id) AS last_name,
                               NULL AS email, NULL AS phone, id % 9 AS city, id % 3 AS country
                        FROM range(3000)""",
        "products": """SELECT id AS product_id, id AS product_name, id % 5 AS category, 1 AS price,
                              1 AS stock FROM range(1000)""",
        "orders": """SELECT id AS order_id, IF(id % 3 = 0, 0, id % 2999) AS customer_id,
                            DATE '2025-12-01' + int(id % 61) AS order_date, NULL AS status
                     FROM range(20000)""",
        "order_details": f"""SELECT id AS order_detail_id,
                                    IF(id % 3 = 0, 1, id % 19997) AS order_id,
                                    IF(id % 3 = 1, 0, id % 997) AS product_id,
                                    1 + pmod(hash(id), 9999) AS quantity, id / 100 AS total_price
                             FROM range({LINE_COUNT})""",
    }
    store = Store(spark, str(tmp_path_factory.mktemp("skewed")))
    draft = store.draft()
    for name, sql in tables.items():
        draft.replace(name, spark.sql(sql))
    draft.publish()
    create_tables(store)
    with scoped_settings(spark, LARGE_TABLE_CONF):
        refresh_warehouse(store, reinvoice=True)
    return store.snapshot()


def get_skew_join_keys(df):
    """Return the skew join keys in the executed plan, without their ``_id`` or ``_key`` suffix."""
    return set(
        re.findall(r"Join\(skew=true\) \[(\w+?)_(?:id|key)#", get_executed_plan(df))
    )


def count_scanned_rows(df):
    """Execute a simple filtered read and return the Parquet scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("report", "hot_joins"),
    [
        (overview.total_sales, {"customer", "product"}),
        (products.best_seller_seasonality, {"customer", "order", "product"}),
        (customers.top_customer_share, {"customer", "product"}),
        (customers.customer_revenue, {"product"}),
    ],
)
def test_reports_use_skew_joins_for_hot_keys(skewed, large_tables, report, hot_joins):
    assert get_skew_join_keys(report(OperationalSales(skewed))) == hot_joins


@pytest.mark.parametrize("small", [(), ("dim_location", "dim_date")])
def test_rebuild_fact_uses_skew_joins_for_hot_keys(skewed, large_tables, small):
    tables = {**skewed, **{name: skewed[name].hint("broadcast") for name in small}}
    assert get_skew_join_keys(rebuild_fact(tables)) >= {"customer", "order", "product"}


def test_denormalize_sales_uses_skew_joins_for_hot_keys(skewed, large_tables):
    assert get_skew_join_keys(denormalize_sales(skewed)) >= {
        "source",
        "date",
        "product",
        "customer",
    }


def test_stream_uses_skew_join_for_large_order(
    spark, skewed, store, large_tables, tmp_path
):
    streams = []
    for name in ("order_details", "orders"):
        raw_df = skewed[name].selectExpr(
            *(f"string({c}) AS {c}" for c in FEEDS[name].columns)
        )
        raw_df.write.parquet(str(tmp_path / name))
        streams.append(read_file_stream(spark, str(tmp_path / name), raw_df.schema))
    with executed_plans(spark) as plans:
        match_lines_with_orders(*streams, store).awaitTermination()
    assert any("skew=true" in plan and "matched_lines" in plan for plan in plans)


@pytest.mark.parametrize(
    "report",
    [
        lambda sales: sales.orders("city"),
        overview.total_sales,
        periods.monthly_growth,
        customers.customer_revenue,
        customers.top_customer_share,
    ],
)
def test_order_lines_are_aggregated_before_join(skewed, large_tables, report):
    plan = get_executed_plan(report(OperationalSales(skewed)))
    assert plan.index("Join [order_id") < plan.index("HashAggregate(keys=[order_id")


def test_skew_join_with_aggregate_requires_stage_boundary(skewed, large_tables):
    lines = skewed["order_details"]
    counts = lines.groupBy("order_id").count()
    assert get_skew_join_keys(lines.join(counts, "order_id")) == set()
    assert get_skew_join_keys(lines.join(with_stage_boundary(counts), "order_id")) == {
        "order"
    }


def test_key_assignment_distributes_identical_rows_across_partitions(
    spark, large_tables
):
    identical_df = spark.range(0, 8000, 1, 8).selectExpr("id DIV 8000 AS value")
    keyed_df = with_consecutive_keys(identical_df, "key", ["value"])
    sizes = (
        keyed_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) <= 2000
    assert keyed_df.selectExpr("count(DISTINCT key)", "max(key)").first() == (
        8000,
        8000,
    )


def test_keys_are_stable_after_shuffle_output_loss(spark, skewed, large_tables):
    totals = skewed["order_details"].groupBy("order_id").count()
    keyed_df = with_consecutive_keys(totals, "key")
    before = keyed_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert keyed_df.collect() == before
    assert "Exchange" not in get_executed_plan(keyed_df)


@pytest.mark.parametrize(
    ("selection", "condition", "most_scanned"),
    [
        ({"date_keys": (20260101, 20260131)}, "date_key > 20260000", 0.4),
        ({"product_key": 500}, "product_key = 500", 0.3),
        ({"customer_key": 1500}, "customer_key = 1500", 0.7),
        ({"source_id": 2}, "false", 0),
    ],
)
def test_fact_reads_skip_unrelated_data(skewed, selection, condition, most_scanned):
    fact_df = read_fact(skewed, **selection)
    assert (
        fact_df.count()
        == skewed["fact_sales"].selectExpr(f"count_if({condition})").first()[0]
    )
    assert count_scanned_rows(fact_df) <= most_scanned * LINE_COUNT


@pytest.fixture(scope="module")
def years_of_sales(spark, large_dir):
    """Build a warehouse from the largest sample dataset with the default AQE settings."""
    store = DataFolder(spark, large_dir).scratch_store(*SHOP_TABLES)
    create_tables(store)
    refresh_warehouse(store, reinvoice=True)
    return store.snapshot()


@pytest.mark.parametrize(
    ("key", "busiest_share", "median_share"),
    [("product_key", 0.3, 0.15), ("customer_key", 0.35, 0.3)],
)
def test_key_lookups_skip_most_of_multi_year_fact_table(
    years_of_sales, key, busiest_share, median_share
):
    fact_df = years_of_sales["fact_sales"]
    ranked = fact_df.groupBy(key).count().orderBy("count", key).collect()
    for row, max_share in (
        (ranked[-1], busiest_share),
        (ranked[len(ranked) // 2], median_share),
    ):
        scanned_rows = count_scanned_rows(read_fact(years_of_sales, **{key: row[key]}))
        assert row["count"] <= scanned_rows <= max_share * fact_df.count()


def test_date_and_product_filters_prune_fact_table_scans(spark, years_of_sales):
    sales = WarehouseSales(years_of_sales)
    total_rows = years_of_sales["fact_sales"].count()
    june_df = read_fact(years_of_sales, date_keys=(20260601, 20260630))
    assert count_scanned_rows(june_df) < 0.15 * total_rows
    latest_year_plan = get_executed_plan(products.top_products_latest_year(sales))
    assert re.search(
        r"PartitionFilters: \[isnotnull\(year#\d+\), \(year#\d+ = ", latest_year_plan
    )
    rows_read = count_input_rows(
        spark, lambda: products.product_demand(sales, "Statement").collect()
    )
    assert rows_read < 0.4 * total_rows


def test_date_and_product_filters_are_pushed_down_to_operational_scans(
    spark, awkward_dir
):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        latest_year_plan = get_executed_plan(
            queries.top_products_latest_year(spark, awkward_dir)
        )
        demand_plan = get_executed_plan(queries.product_demand(spark, awkward_dir))
    assert "GreaterThanOrEqual(order_date," in latest_year_plan
    assert re.search(
        r"db_order_details.*PushedFilters: .*Equal\w*\(product_id,", demand_plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(queries.total_sales(spark, awkward_dir))
    assert "GreaterThan(quantity,0)" in plan
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "ReadSchema: struct<product_id:bigint>" in plan


def test_warehouse_period_reports_need_no_join(skewed):
    assert "Join" not in get_executed_plan(
        periods.monthly_growth(WarehouseSales(skewed))
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, skewed, awkward_dir):
    best_sellers = places.top_products_by_country_year(WarehouseSales(skewed))
    for ranked_df in (best_sellers, feed_queries.dedupe_by_key(spark, awkward_dir)):
        assert re.search("WindowGroupLimit .* Partial", get_executed_plan(ranked_df))


def test_feed_load_uses_one_shuffle_and_no_python_udfs(spark, awkward_dir):
    plan = get_executed_plan(feed_queries.load_orders(spark, awkward_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_foreign_key_check_scans_each_feed_once(spark, awkward_dir):
    assert (
        get_executed_plan(feed_queries.check_foreign_keys(spark, awkward_dir)).count(
            "FileScan"
        )
        == 4
    )


def test_fact_table_computes_z_order_after_shuffle_and_uses_zstd(skewed):
    post_shuffle, pre_shuffle = get_executed_plan(rebuild_fact(skewed)).split(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    assert "z_order" in post_shuffle and "z_order" not in pre_shuffle
    assert all(
        file.endswith(".zstd.parquet") for file in skewed["fact_sales"].inputFiles()
    )


def test_totals_by_customer_and_product_shuffle_less_than_plain_group_by(
    spark, years_of_sales, large_tables
):
    sales = WarehouseSales(years_of_sales)
    keys = ("product_name", "full_name", "year", "month")

    def get_shuffle_bytes(build_totals):
        return sum_stage_metric(
            spark,
            lambda: build_totals()[[*keys, "revenue"]].tail(1),
            "shuffleWriteBytes",
        )

    baseline = get_shuffle_bytes(
        lambda: sales.lines(*keys)
        .groupBy(*keys)
        .agg(F.expr("sum(sales_amount) revenue"))
    )
    assert get_shuffle_bytes(lambda: sales.totals(*keys)) < 0.9 * baseline


def test_skewed_customer_totals_are_correct_and_distributed(
    skewed, large_tables, monkeypatch
):
    monkeypatch.setattr("tillhouse.reports.sales._GREAT_BUYER_LINES", 1000)
    keys = ("product_name", "full_name", "year", "month")
    totals = WarehouseSales(skewed).totals(*keys)
    assert_same_rows(totals, OperationalSales(skewed).totals(*keys))
    partition_ids = (
        totals.filter("full_name = 'A 0'").selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids.count() == 16


def test_foreign_key_check_deduplicates_and_counts_ids_in_separate_tasks(
    spark, awkward_dir
):
    settings = {"spark.sql.maxMetadataStringLength": "1000"}
    with scoped_settings(spark, settings), executed_plans(spark) as plans:
        feed_queries.check_foreign_keys(spark, awkward_dir).collect()
    for name in FEEDS:
        (scan_plan,) = (plan for plan in plans if f"feed_{name}.parquet" in plan)
        assert "missing_id" not in scan_plan

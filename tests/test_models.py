"""Test duplicate grouping against BFS, segmentation against k-means, and forecasts on a holdout."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tillhouse.models import queries, sql
from tillhouse.models.forecast import backtest_demand
from tillhouse.models.kmeans import KMeans
from tillhouse.models.segments import customer_segments
from tillhouse.operators.frames import create_local_df
from tillhouse.reports.sales import OperationalSales
from tillhouse.schema import TABLES
from tillhouse.sources.data_folder import DataFolder


def compute_inertia(points, labels):
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def nearest(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def reference_k_means_inertia(points, restarts=40):
    rng = np.random.default_rng(5)
    best_inertia = np.inf
    for _ in range(restarts):
        labels = nearest(points, rng.choice(points, 4, replace=False))
        for _ in range(40):
            labels = nearest(
                points, [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


def get_standardized_features(rows):
    """Return the standardized RFM features and segment labels of the customer rows."""
    _, recency, purchases, revenue, labels = np.array(rows, dtype=float).T
    features = np.column_stack([recency, np.log(purchases), np.log1p(revenue)])
    features = features[:, np.ptp(features, axis=0) > 0]
    return (features - features.mean(axis=0)) / features.std(axis=0), labels


def create_shop(spark, purchases):
    """Build synthetic sales data with one customer and one order per ``(day, quantity)``."""
    ids = range(len(purchases))
    tables = {
        "customers": [(n, "A", "B", None, None, None, None) for n in ids],
        "products": [(1, "Clip", "Office", Decimal(1), 1)],
        "orders": [(n, n, purchases[n][0], None) for n in ids],
        "order_details": [(n, n, 1, purchases[n][1], Decimal(1)) for n in ids],
    }
    return OperationalSales(
        {n: create_local_df(spark, t, TABLES[n].ddl) for n, t in tables.items()}
    )


def run_forecast(spark, history_months, units_fn):
    """Forecast January to June 2026 from a history generated by ``units_fn(year, month)``."""
    periods = (divmod(2026 * 12 + offset, 12) for offset in range(-history_months, 6))
    sales = create_shop(
        spark, [(date(y, m + 1, 1), units_fn(y, m + 1)) for y, m in periods]
    )
    return [row.forecast_units for row in sorted(backtest_demand(sales).collect())]


def test_duplicate_groups_match_breadth_first_search(spark, data_dir):
    customers_by_contact = defaultdict(set)
    contacts = {}
    customers = fetch_sql_rows(
        "SELECT customer_id, email, phone FROM db_customers", data_dir
    )
    for customer_id, email, phone in customers:
        contacts[customer_id] = list(
            filter(None, [email and email.encode().lower(), phone])
        )
        for contact in contacts[customer_id]:
            customers_by_contact[contact].add(customer_id)
    expected = []
    for customer_id in contacts:
        group, frontier = set(), {customer_id}
        while frontier:
            group |= frontier
            frontier = {
                b
                for a in frontier
                for c in contacts[a]
                for b in customers_by_contact[c]
            }
            frontier -= group
        expected.append((customer_id, min(group), len(group)))
    assert_same_rows(queries.duplicate_customer_groups(spark, data_dir), expected)


def test_segment_features_match_reference_sql(spark, data_dir):
    segments = queries.customer_segments(spark, data_dir)
    assert_matches_sql(segments.drop("segment_no"), sql.CUSTOMER_FEATURES, data_dir)


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_segments_are_compact_ordered_and_deterministic(
    spark, sample_data, awkward_dir, folder
):
    data_dir = awkward_dir if folder == "awkward" else str(sample_data / "sf0.01")
    rows = queries.customer_segments(spark, data_dir).collect()
    points, labels = get_standardized_features(rows)
    revenue = np.array([row.revenue for row in rows], dtype=float)
    assert compute_inertia(points, labels) <= 1.02 * reference_k_means_inertia(points)
    means = [revenue[labels == segment_no].mean() for segment_no in (1, 2, 3, 4)]
    assert means == sorted(means, reverse=True)

    shuffled = {
        name: t.repartition(5)
        for name, t in DataFolder(spark, data_dir).tables().items()
    }
    assert_same_rows(customer_segments(OperationalSales(shuffled)), rows)


def test_recency_outlier_does_not_collapse_other_segments(spark):
    days = [date(1500, 1, 1), *(date(2024, 1, 1) + timedelta(n) for n in range(700))]
    rows = customer_segments(create_shop(spark, [(day, 1) for day in days])).collect()
    points, labels = get_standardized_features(sorted(rows))
    reference_labels = np.array([3, *(n * 3 // 700 for n in range(700))])
    assert compute_inertia(points, labels) <= 1.02 * compute_inertia(
        points, reference_labels
    )


def test_single_customer_is_assigned_to_segment_one(spark, awkward_dir):
    tables = DataFolder(spark, awkward_dir).tables()
    tables["customers"] = tables["customers"].filter("customer_id = 0")
    assert_same_rows(customer_segments(OperationalSales(tables)), [(0, 0, 1, 0, 1)])


@pytest.mark.parametrize("seed", range(5))
def test_k_means_is_near_optimal_on_small_inputs(spark, seed):
    points = np.random.default_rng(seed).standard_cauchy((7, 3))
    best_inertia = min(
        compute_inertia(points, np.array((0, *labels)))
        for labels in product(range(4), repeat=6)
    )
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = create_local_df(spark, rows, "id int, x double, y double, z double")
    centroids = KMeans("id", ["x", "y", "z"], 4).fit(df)
    assert compute_inertia(points, nearest(points, centroids)) <= 1.05 * best_inertia


def test_forecast_covers_holdout_months(spark, data_dir):
    forecast = queries.category_demand_forecast(spark, data_dir)
    actuals_sql = (
        f"SELECT * EXCLUDE (yardstick) FROM ({sql.HELD_OUT_DEMAND_WITH_BASELINE})"
    )
    assert_matches_sql(forecast.drop("forecast_units"), actuals_sql, data_dir)
    assert all(0 <= row.forecast_units < np.inf for row in forecast.collect())


@pytest.mark.parametrize(("size", "allowed"), [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_forecast_beats_prior_year_mean_baseline(spark, sample_data, size, allowed):
    data_dir = str(sample_data / size)
    forecast = queries.category_demand_forecast(spark, data_dir).collect()
    baseline = fetch_sql_rows(sql.HELD_OUT_DEMAND_WITH_BASELINE, data_dir)
    error, baseline_error = (
        sum(abs(r[3] - r[4]) for r in rows) for rows in (forecast, baseline)
    )
    assert error < allowed * baseline_error


@pytest.mark.parametrize("first_day", ["2000-01-01", "2025-11-01"])
def test_holdout_data_does_not_leak_into_forecast(spark, sample_data, first_day):
    tables = DataFolder(spark, str(sample_data / "sf0.001")).tables()
    tables["orders"] = tables["orders"].filter(F.col("order_date") >= first_day)
    holdout_orders = (
        tables["orders"].filter("year(order_date) = 2026").select("order_id")
    )
    is_holdout = F.col("order_id").isin(holdout_orders)
    lines = tables["order_details"]
    inflated_lines = lines.union(
        lines.filter(is_holdout).withColumn("quantity", F.lit(1000))
    )
    original_forecast, altered_forecast = (
        backtest_demand(OperationalSales(tables | {"order_details": df})).drop(
            "actual_units"
        )
        for df in (lines, inflated_lines)
    )
    assert original_forecast.filter("forecast_units IS NULL").isEmpty()
    assert_same_rows(altered_forecast, original_forecast)


def test_forecast_falls_back_to_old_history_without_recent_data(spark):
    sales = create_shop(spark, [(date(1500, 3, 1), 40), (date(2026, 6, 1), 7)])
    assert [row.forecast_units for row in backtest_demand(sales).collect()] == [40] * 6


@pytest.mark.parametrize("months", [12, 23, 48])
def test_forecast_captures_yearly_seasonality(spark, months):
    forecast = run_forecast(
        spark, months, lambda _, month: 6000 if month == 3 else 1000
    )
    assert forecast == pytest.approx([1000, 1000, 6000, 1000, 1000, 1000], rel=0.02)


@pytest.mark.parametrize(("months", "year"), [(23, 2024), (96, 2018)])
def test_forecast_trains_on_partial_and_old_years(spark, months, year):
    forecast = run_forecast(
        spark, months, lambda *period: 1800 if period == (year, 4) else 1000
    )
    assert forecast[3] > 1.02 * forecast[4]


@pytest.mark.parametrize("months", [12, 23])
def test_outlier_month_is_damped_with_short_history(spark, months):
    forecast = run_forecast(
        spark, months, lambda *period: 10**7 if period == (2025, 3) else 1000
    )
    assert forecast == pytest.approx([1000] * 6, rel=0.1)


def test_outlier_order_is_not_treated_as_seasonality(spark, sample_data):
    tables = DataFolder(spark, str(sample_data / "sf0.01")).tables()
    order_id = (
        tables["orders"]
        .filter("trunc(order_date, 'month') = '2025-03-01'")
        .first()
        .order_id
    )
    lines = tables["order_details"]
    outlier_cols = {"order_id": F.lit(order_id), "quantity": F.lit(10**6)}
    inflated_lines = lines.union(
        lines.filter("total_price > 0").limit(1).withColumns(outlier_cols)
    )
    original_forecast, altered_forecast = (
        backtest_demand(OperationalSales(tables | {"order_details": df})).collect()
        for df in (lines, inflated_lines)
    )
    total = sum(row.forecast_units for row in original_forecast)
    assert sum(row.forecast_units for row in altered_forecast) == pytest.approx(
        total, rel=0.1
    )

"""Registry of the thirty standard business reports and the eight load validation listings."""

from collections.abc import Callable
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame

from tillhouse.operators.frames import Frames
from tillhouse.reports import (
    categories,
    customers,
    overview,
    periods,
    places,
    products,
    summaries,
)
from tillhouse.reports.sales import Sales
from tillhouse.schema import OPERATIONAL_TABLES

Report = Callable[[Sales], DataFrame]

# Columns that sales can be pre-aggregated by without changing a report's result.
# None means no pre-aggregation.
Grain = tuple[str, ...] | None

# Default product for the product demand report.
DEFAULT_PRODUCT = "Statement"

_SEASONALITY_GRAIN = ("product_key", "month")

LISTINGS: dict[str, Callable[[Frames], DataFrame]] = {
    **{name: itemgetter(name) for name in OPERATIONAL_TABLES},
    "sales_detail": overview.sales_detail,
    "invoice_listing": overview.invoice_listing,
}


def reports_by_grain(
    product_name: str = DEFAULT_PRODUCT,
) -> dict[Grain, dict[str, Report]]:
    """Return reports keyed by grain and name, so each grain can share one pre-aggregation."""
    demand_report = {
        "product_demand": partial(products.product_demand, product_name=product_name)
    }
    period_reports = _index_by_name(
        overview.total_sales,
        overview.avg_sale_per_line,
        periods.sales_by_day,
        periods.sales_by_month,
        periods.sales_by_year,
        periods.monthly_trend,
        periods.peak_months,
        periods.revenue_year_to_date,
        periods.monthly_growth,
        periods.quarterly_growth,
        periods.yearly_growth,
    )
    product_reports = _index_by_name(
        products.top_products,
        products.product_revenue,
        products.slow_moving_products,
        products.product_avg_price,
        categories.category_gap,
        categories.category_share,
    )
    customer_reports = _index_by_name(
        customers.top_customers,
        customers.customer_revenue,
        customers.customer_avg_units,
        customers.customer_avg_sale,
        customers.top_customer_share,
        customers.sales_by_segment,
        places.sales_by_location,
        places.region_performance,
    )
    # These scan one year or one product, which is cheaper than pre-aggregating at their grain.
    filtered_reports = _index_by_name(products.top_products_latest_year) | demand_report
    base_table_reports = _index_by_name(
        summaries.sales_by_product_customer_month, overview.total_invoiced
    )
    return {
        None: base_table_reports | filtered_reports,
        ("full_date", "year", "quarter", "month"): period_reports,
        ("customer_key", "location_key"): customer_reports,
        ("product_key",): product_reports,
        _SEASONALITY_GRAIN: _index_by_name(products.product_seasonality),
    }


def get_grain_measures(grain: tuple[str, ...]) -> list[str]:
    """Return the pre-aggregated measures required by the reports at the given grain."""
    if grain == _SEASONALITY_GRAIN:
        return ["units"]
    price_measures = ["unit_price_sum"] if "product_key" in grain else []
    return ["line_count", "units", "revenue", *price_measures]


def business_reports(product_name: str = DEFAULT_PRODUCT) -> dict[str, Report]:
    """Return all reports keyed by name, as callables that take only a ``Sales`` instance."""
    groups = reports_by_grain(product_name).values()
    return {name: report for group in groups for name, report in group.items()}


def _index_by_name(*reports: Report) -> dict[str, Report]:
    return {report.__name__: report for report in reports}

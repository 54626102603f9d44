"""Entry points that run reports directly against the operational tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.reports import categories, customers, overview, periods, places, products
from tillhouse.reports.catalog import DEFAULT_PRODUCT
from tillhouse.reports.sales import OperationalSales, Sales
from tillhouse.sources.data_folder import SHOP_TABLES, DataFolder


def load_folder_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Load sales from the operational tables in a data folder."""
    return OperationalSales(DataFolder(spark, data_dir).tables())


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, which is null if there are no sales."""
    return overview.total_sales(load_folder_sales(spark, data_dir))


def avg_sale_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average sale amount per order line."""
    return overview.avg_sale_per_line(load_folder_sales(spark, data_dir))


def total_invoiced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total invoiced amount. It is net of refunds, so can be below ``total_sales``."""
    tables = DataFolder(spark, data_dir).tables(["orders", "order_details"])
    return overview.total_invoiced(OperationalSales(tables))


def revenue_by_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's revenue by order status."""
    return overview.revenue_by_order_status(load_folder_sales(spark, data_dir))


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per day."""
    return periods.sales_by_day(load_folder_sales(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per calendar month."""
    return periods.sales_by_month(load_folder_sales(spark, data_dir))


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per year."""
    return periods.sales_by_year(load_folder_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, including each month's quarter."""
    return periods.monthly_trend(load_folder_sales(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top months by revenue, breaking ties by earliest month."""
    return periods.peak_months(load_folder_sales(spark, data_dir))


def revenue_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a year-to-date running total."""
    return periods.revenue_year_to_date(load_folder_sales(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth as a percentage."""
    return periods.monthly_growth(load_folder_sales(spark, data_dir))


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter revenue growth as a percentage."""
    return periods.quarterly_growth(load_folder_sales(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth as a percentage."""
    return periods.yearly_growth(load_folder_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by units sold, breaking ties by name."""
    return products.top_products(load_folder_sales(spark, data_dir))


def top_products_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best sellers of the latest year with orders; empty if that year has no sales."""
    return products.top_products_latest_year(load_folder_sales(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with sales, by descending revenue."""
    return products.product_revenue(load_folder_sales(spark, data_dir))


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with sales, by ascending units sold."""
    return products.slow_moving_products(load_folder_sales(spark, data_dir))


def product_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average unit selling price, not weighted by quantity."""
    return products.product_avg_price(load_folder_sales(spark, data_dir))


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product and month of year, aggregated across all years."""
    return products.product_seasonality(load_folder_sales(spark, data_dir))


def best_seller_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each best seller's monthly distribution of units with that of all products."""
    return products.best_seller_seasonality(load_folder_sales(spark, data_dir))


def stock_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory turnover (recent units sold / stock) per product, including unsold ones."""
    return products.stock_rotation(load_folder_sales(spark, data_dir))


def category_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories by descending revenue, with the difference from the previous category."""
    return categories.category_gap(load_folder_sales(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue and its percentage of total revenue."""
    return categories.category_share(load_folder_sales(spark, data_dir))


def category_same_month_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous year."""
    return categories.category_same_month_last_year(load_folder_sales(spark, data_dir))


def approx_sale_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 sale amounts per category."""
    return categories.approx_sale_percentiles(load_folder_sales(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customers by purchase count, breaking ties by full name."""
    return customers.top_customers(load_folder_sales(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue for each customer with sales, by descending revenue."""
    return customers.customer_revenue(load_folder_sales(spark, data_dir))


def customer_avg_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average quantity per sale."""
    return customers.customer_avg_units(load_folder_sales(spark, data_dir))


def customer_avg_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average sale amount."""
    return customers.customer_avg_sale(load_folder_sales(spark, data_dir))


def top_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customers' percentage of total revenue, grouping by key rather than name."""
    return customers.top_customer_share(load_folder_sales(spark, data_dir))


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, units and revenue per customer country and customer type."""
    return customers.sales_by_segment(load_folder_sales(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and add the cumulative share, breaking ties by lowest ID."""
    return customers.customer_concentration(load_folder_sales(spark, data_dir))


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per country, region and city. Nulls are labelled after grouping."""
    return places.sales_by_location(load_folder_sales(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions and cities by descending revenue. Missing regions fall back to the country."""
    return places.region_performance(load_folder_sales(spark, data_dir))


def top_products_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by units sold per country and year, breaking ties by name."""
    return places.top_products_by_country_year(load_folder_sales(spark, data_dir))


def product_demand(
    spark: SparkSession, data_dir: str, product_name: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Return monthly units and revenue for products that exactly match ``product_name``."""
    return products.product_demand(load_folder_sales(spark, data_dir), product_name)


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines, including refunds, with their customer, product, date and status."""
    return overview.sales_detail(DataFolder(spark, data_dir).tables())


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's invoiced total with its revenue."""
    return overview.invoice_reconciliation(DataFolder(spark, data_dir).tables())

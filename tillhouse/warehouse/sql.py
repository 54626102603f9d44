"""DuckDB SQL equivalents of ``queries`` over the same tables, for independent validation."""

from tillhouse.feeds.sql import ACCEPTED_FEEDS

INVOICES = """
    invoices AS (
        SELECT row_number() OVER (ORDER BY order_id) AS invoice_id, order_id,
               order_date AS invoice_date, sum(total_price)::DECIMAL(18,2) AS total_amount
        FROM order_details JOIN orders USING (order_id) GROUP BY order_id, order_date)"""

CUSTOMER_MEMBERS = """
    SELECT customer_id AS customer_id_source, first_name || ' ' || last_name AS full_name, email,
           phone, city, NULL::VARCHAR AS region, country, 'General' AS customer_type,
           true AS is_active"""

PRODUCT_MEMBERS = """
    SELECT product_id AS product_id_source, product_name, category, price AS current_price,
           true AS is_active"""


def _build_dimension_changes_sql(
    dimension: str, members_sql: str, attributes: str
) -> str:
    natural_key = f"{dimension}_id_source"
    surrogate_key = f"{dimension}_key"
    changed_columns_sql = ", ".join(
        f"if(d.{name} IS DISTINCT FROM m.{name}, '{name}', NULL)"
        for name in attributes.split()
    )
    return f"""
    SELECT '{dimension}' AS dimension, coalesce(d.{natural_key}, m.{natural_key}) AS natural_id,
           {surrogate_key} AS stored_key,
           CASE WHEN {surrogate_key} ISNULL THEN 'insert' WHEN m.{natural_key} ISNULL THEN 'stale'
                ELSE 'update' END AS action,
           if(action = 'update', list_sort(list_distinct([{changed_columns_sql}])), []) AS changed_columns
    FROM dw_dim_{dimension} d FULL JOIN ({members_sql} FROM db_{dimension}s) m
      ON d.{natural_key} = m.{natural_key}"""


_CUSTOMER_ATTRIBUTES = (
    "full_name email phone city region country customer_type is_active"
)
_PRODUCT_ATTRIBUTES = "product_name category current_price is_active"

DIMENSION_CHANGE_REPORT = f"""
    SELECT * FROM ({_build_dimension_changes_sql("customer", CUSTOMER_MEMBERS, _CUSTOMER_ATTRIBUTES)}
                   UNION ALL {_build_dimension_changes_sql("product", PRODUCT_MEMBERS, _PRODUCT_ATTRIBUTES)})
    WHERE action <> 'update' OR len(changed_columns) > 0"""

BUILD_DIM_DATE = """
    SELECT DISTINCT strftime(order_date, '%Y%m%d')::INTEGER AS date_key, order_date AS full_date,
           day(order_date)::INTEGER AS day, month(order_date)::INTEGER AS month,
           monthname(order_date) AS month_name, quarter(order_date)::INTEGER AS quarter,
           year(order_date)::INTEGER AS year, weekofyear(order_date)::INTEGER AS week_of_year
    FROM db_orders"""

INVOICE_LISTING = f"WITH {ACCEPTED_FEEDS}, {INVOICES} SELECT * FROM invoices"

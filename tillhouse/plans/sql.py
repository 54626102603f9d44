"""DuckDB reference SQL that independently verifies ``queries`` against the same tables."""

from tillhouse.feeds.sql import (
    ACCEPTED_FEEDS,
    CUSTOMER_VERSIONS,
    LOADED_FEEDS,
    LOADED_LINES_WITHOUT_IDS,
)
from tillhouse.reports import sql as report_sql
from tillhouse.reports.catalog import business_reports
from tillhouse.reports.sql import SALES, STORED_TABLES
from tillhouse.warehouse.sql import CUSTOMER_MEMBERS, INVOICES, PRODUCT_MEMBERS


def build_dimension_upsert_sql(dimension: str, members_sql: str) -> str:
    """Build a query for the customer or product dimension after upserting ``members_sql`` rows."""
    target_table = f"dw_dim_{dimension}"
    natural_key = f"{dimension}_id_source"
    surrogate_key = f"{dimension}_key"
    return f"""
    WITH members AS ({members_sql})
    SELECT {surrogate_key}, members.* FROM {target_table} JOIN members USING ({natural_key})
    UNION ALL SELECT * FROM {target_table} ANTI JOIN members USING ({natural_key})
    UNION ALL SELECT (SELECT coalesce(max({surrogate_key}), 0) FROM {target_table})
                         + row_number() OVER (ORDER BY {natural_key}), *
              FROM members ANTI JOIN {target_table} USING ({natural_key})"""


GENERATE_INVOICES = f"WITH {STORED_TABLES}, {INVOICES} SELECT * FROM invoices"

MERGE_DIM_CUSTOMER = build_dimension_upsert_sql(
    "customer", f"{CUSTOMER_MEMBERS} FROM db_customers"
)

MERGE_DIM_PRODUCT = build_dimension_upsert_sql(
    "product", f"{PRODUCT_MEMBERS} FROM db_products"
)

MERGE_DIM_LOCATION = """
    SELECT * FROM dw_dim_location
    UNION ALL
    SELECT (SELECT coalesce(max(location_key), 0) FROM dw_dim_location)
               + row_number() OVER (ORDER BY city NULLS FIRST, country NULLS FIRST),
           city, NULL, country
    FROM (SELECT nullif(city, '') AS city, nullif(country, '') AS country FROM db_customers
          EXCEPT SELECT nullif(city, ''), nullif(country, '') FROM dw_dim_location
                 WHERE nullif(region, '') ISNULL)"""

REFRESHED_FACT_WITHOUT_KEYS = f"""
    WITH {STORED_TABLES}, {SALES}, {INVOICES}
    SELECT strftime(order_date, '%Y%m%d')::INTEGER AS date_key, customer_key, product_key,
           location_key, 1::BIGINT AS source_id, order_id AS order_id_source,
           invoice_id AS invoice_id_source, quantity, unit_price, total_price AS sales_amount,
           1 AS transaction_count
    FROM sales s JOIN invoices USING (order_id)
         JOIN ({MERGE_DIM_CUSTOMER}) c ON c.customer_id_source = s.customer_id
         JOIN ({MERGE_DIM_PRODUCT}) p ON p.product_id_source = s.product_id
         JOIN ({MERGE_DIM_LOCATION}) l
           ON nullif(l.city, '') IS NOT DISTINCT FROM s.city
          AND nullif(l.country, '') IS NOT DISTINCT FROM s.country
    WHERE nullif(l.region, '') ISNULL"""

CREATE_STORE = """
    SELECT table_name, row_count ISNULL AS created, column_count,
           coalesce(row_count, 0) AS row_count
    FROM (VALUES ('customers', 7), ('products', 5), ('orders', 4), ('order_details', 5),
                 ('invoices', 4), ('data_sources', 3), ('dim_date', 8), ('dim_customer', 10),
                 ('dim_product', 6), ('dim_location', 4), ('dim_source', 3), ('fact_sales', 12)
         ) declared (table_name, column_count)
    LEFT JOIN (SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dw_dim_customer
               UNION ALL SELECT 'dim_product', count(*) FROM dw_dim_product
               UNION ALL SELECT 'dim_location', count(*) FROM dw_dim_location) USING (table_name)"""

RELOAD_WITH_QUARANTINE = f"""
    WITH {ACCEPTED_FEEDS}, {SALES}, {INVOICES}
    SELECT order_id, invoice_id, order_date AS full_date, customer_id, full_name, city, country,
           product_id, product_name, 'CSV' AS source_type, quantity, unit_price,
           total_price AS sales_amount
    FROM sales JOIN invoices USING (order_id)"""

RELOAD_AFTER_STOP = f"""
    WITH {ACCEPTED_FEEDS}, {SALES}, {INVOICES}
    SELECT table_name, row_count, row_count AS distinct_keys, amount::DECIMAL(28,2) AS amount
    FROM (SELECT 'order_details', count(*), sum(total_price) FROM order_details
          UNION ALL SELECT 'invoices', count(*), sum(total_amount) FROM invoices
          UNION ALL SELECT 'fact_sales', count(*), sum(total_price) FROM sales
          UNION ALL SELECT unnest(['customers', 'dim_customer']), count(*), NULL FROM customers
          UNION ALL SELECT unnest(['products', 'dim_product']), count(*), NULL FROM products
          UNION ALL SELECT unnest(['data_sources', 'dim_source']), 3, NULL
          UNION ALL SELECT 'orders', count(*), NULL FROM orders
          UNION ALL SELECT 'dim_date', count(DISTINCT order_date), NULL FROM orders
          UNION ALL SELECT 'dim_location', count(DISTINCT [city, country]), NULL FROM customers
         ) totals (table_name, row_count, amount)"""

APPEND_LOAD = f"""
    WITH {LOADED_FEEDS},
    customers AS (
        SELECT customer_id FROM db_customers
        UNION SELECT customer_id FROM loaded_customers
              GROUP BY ALL HAVING count(*) = 1 AND bool_and(len(findings) = 0)),
    products AS (
        SELECT product_id FROM db_products
        UNION SELECT product_id FROM loaded_products
              GROUP BY ALL HAVING count(*) = 1 AND bool_and(len(findings) = 0)),
    orders AS (
        SELECT order_id, order_date FROM db_orders
        UNION ALL SELECT order_id, order_date
                  FROM (FROM loaded_orders QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
                       SEMI JOIN customers USING (customer_id) ANTI JOIN db_orders USING (order_id)
                  WHERE len(findings) = 0),
    order_details AS (
        SELECT order_id, total_price FROM db_order_details
        UNION ALL SELECT order_id, total_price
                  FROM loaded_order_details SEMI JOIN orders USING (order_id)
                       SEMI JOIN products USING (product_id)
                  WHERE len(findings) = 0 AND quantity > 0),
    {INVOICES}
    SELECT 'invoices' AS table_name, 0::BIGINT AS rows_before, count(*) AS rows_added,
           0::BIGINT AS rows_rejected, count(*) AS rows_after,
           sum(total_amount)::DECIMAL(28,2) AS amount_after
    FROM invoices""" + "".join(
    f"""
    UNION ALL SELECT '{table}', earlier, later - earlier, offered - (later - earlier), later, amount
    FROM (SELECT (SELECT count(*) FROM db_{table}) AS earlier, count(*) AS later,
                 (SELECT count(*) FROM loaded_{table}) AS offered, {amount_sql} AS amount
          FROM {table})"""
    for table, amount_sql in (
        ("customers", "NULL"),
        ("products", "NULL"),
        ("orders", "NULL"),
        ("order_details", "sum(total_price)::DECIMAL(28,2)"),
    )
)

LATE_LINES_RESTATEMENT = f"""
    WITH customers AS (FROM db_customers), products AS (FROM db_products),
    orders AS (FROM db_orders),
    late AS (
        FROM ({LOADED_LINES_WITHOUT_IDS}) SEMI JOIN orders USING (order_id)
             SEMI JOIN products USING (product_id)
        WHERE quantity > 0),
    order_details AS (FROM db_order_details UNION ALL BY NAME FROM late), {SALES}, {INVOICES}
    SELECT order_id, lines_added,
           (SELECT sum(total_price) FROM db_order_details d WHERE d.order_id = t.order_id)
               ::DECIMAL(18,2) AS invoice_before,
           total_amount AS invoice_after,
           (SELECT coalesce(sum(total_price), 0) FROM sales s WHERE s.order_id = t.order_id)
               ::DECIMAL(28,2) AS revenue_after
    FROM (SELECT order_id, count(*) AS lines_added FROM late GROUP BY ALL) t
         JOIN invoices USING (order_id)"""

FACT_SELECTIVE_READS = f"WITH {STORED_TABLES}, {SALES}" + " UNION ALL".join(
    f"""
    SELECT '{selection}' AS selection, count(*) AS line_count, sum(quantity)::BIGINT AS units,
           sum(total_price)::DECIMAL(28,2) AS revenue
    FROM sales WHERE {key_sql} = (SELECT {key_sql} FROM sales GROUP BY 1 ORDER BY {order_by} LIMIT 1)"""
    for selection, key_sql, order_by in (
        ("date", "year * 100 + month", "1 DESC"),
        ("product", "product_id", "count(*) DESC, 1"),
        ("customer", "customer_id", "count(*) DESC, 1"),
        ("source", "'CSV'", "1"),
    )
)

BUSINESS_REPORT_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({getattr(report_sql, name.upper())})"
    for name in business_reports()
)

LOAD_CHECK_RUN = f"""
    WITH {ACCEPTED_FEEDS}, {INVOICES}
    SELECT listing, row_count, amount::DECIMAL(28,2) AS amount
    FROM (SELECT 'products', count(*), sum(price) FROM products
          UNION ALL SELECT 'customers', count(*), NULL FROM customers
          UNION ALL SELECT 'orders', count(*), NULL FROM orders
          UNION ALL SELECT 'data_sources', 3, NULL
          UNION ALL SELECT unnest(['order_details', 'sales_detail']), count(*), sum(total_price)
                    FROM order_details
          UNION ALL SELECT unnest(['invoices', 'invoice_listing']), count(*), sum(total_amount)
                    FROM invoices
         ) totals (listing, row_count, amount)"""

RELEASE_QUARANTINE = f"""
    WITH {ACCEPTED_FEEDS},
    all_customers AS (
        SELECT customer_id FROM customers
        UNION SELECT customer_id FROM judged_orders SEMI JOIN db_customers USING (customer_id)
              WHERE reason = 'orphan'),
    all_products AS (
        SELECT product_id FROM products
        UNION SELECT product_id FROM judged_order_details SEMI JOIN db_products USING (product_id)
              WHERE reason = 'orphan'),
    all_orders AS (
        FROM judged_orders SEMI JOIN all_customers USING (customer_id)
        WHERE coalesce(reason, 'orphan') = 'orphan'),
    all_lines AS (
        FROM judged_order_details SEMI JOIN all_orders USING (order_id)
             SEMI JOIN all_products USING (product_id)
        WHERE coalesce(reason, 'orphan') = 'orphan')
    SELECT table_name, rows_before, rows_after, still_quarantined,
           amount::DECIMAL(28,2) AS amount_after
    FROM (SELECT 'order_details', count(*) - count(reason), count(*),
                 (SELECT count(*) FROM judged_order_details) - count(*), sum(total_price)
          FROM all_lines
          UNION ALL SELECT 'orders', count(*) - count(reason), count(*),
                           (SELECT count(*) FROM judged_orders) - count(*), NULL FROM all_orders
          UNION ALL SELECT 'customers', count(*) - count(reason),
                           (SELECT count(*) FROM all_customers), count(reason), NULL
                    FROM judged_customers
          UNION ALL SELECT 'products', count(*) - count(reason),
                           (SELECT count(*) FROM all_products), count(reason), NULL
                    FROM judged_products
          UNION ALL SELECT 'invoices', count(DISTINCT order_id) FILTER (reason ISNULL),
                           count(DISTINCT order_id), 0, sum(total_price) FROM all_lines
          UNION ALL SELECT 'fact_sales', count(*) - count(reason), count(*), 0, sum(total_price)
                    FROM all_lines WHERE total_price >= 0
         ) totals (table_name, rows_before, rows_after, still_quarantined, amount)"""

CUSTOMER_HISTORY = f"""
    WITH {STORED_TABLES}, {SALES},
    states AS (
        SELECT customer_id, received_at AS valid_from,
               struct_pack(*COLUMNS('name|email|phone|city|country')) AS state
        FROM (SELECT customer_id, received_at, nullif(COLUMNS('name|email|phone|city|country'), '')
              FROM (FROM db_customers UNION ALL BY NAME FROM ({CUSTOMER_VERSIONS})))),
    versions AS (
        SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version_no, valid_from,
               lead(valid_from) OVER in_time AS valid_to, state.*
        FROM (FROM states QUALIFY state IS DISTINCT FROM
                  lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
        WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
    SELECT v.*, count(order_id) AS line_count,
           coalesce(sum(total_price), 0)::DECIMAL(28,2) AS revenue
    FROM versions v LEFT JOIN sales s
         ON s.customer_id = v.customer_id AND order_date >= coalesce(valid_from, '-infinity')
        AND order_date < coalesce(valid_to, 'infinity')
    GROUP BY ALL"""

"""DuckDB SQL equivalents of ``queries`` over the same tables, for independent validation."""

from tillhouse.feeds.sql import DEDUPE_BY_KEY, LOAD_ORDERS, LOADED_LINES_WITHOUT_IDS
from tillhouse.plans.sql import GENERATE_INVOICES, build_dimension_upsert_sql
from tillhouse.reports.sql import SALES_BY_DAY
from tillhouse.warehouse.sql import CUSTOMER_MEMBERS

STREAM_LOAD_ORDER_DETAILS = LOADED_LINES_WITHOUT_IDS

STREAM_SALES_BY_DAY = SALES_BY_DAY

STREAM_LINES_MEET_ORDERS = f"""
    SELECT l.*, customer_id, order_date, o.order_id NOTNULL AS matched
    FROM ({LOADED_LINES_WITHOUT_IDS}) l LEFT JOIN ({LOAD_ORDERS}) o ON o.order_id = l.order_id"""

STREAMED_INVOICES_WITHOUT_IDS = (
    f"SELECT * EXCLUDE (invoice_id) FROM ({GENERATE_INVOICES})"
)

STREAMED_CUSTOMERS_WITHOUT_NEW_KEYS = f"""
    SELECT d.customer_key, m.* EXCLUDE (customer_key), d.customer_key ISNULL AS is_new
    FROM ({build_dimension_upsert_sql("customer", f"{CUSTOMER_MEMBERS} FROM ({DEDUPE_BY_KEY})")}) m
         LEFT JOIN dw_dim_customer d ON d.customer_key = m.customer_key"""

"""DuckDB SQL equivalents of ``queries``, run on the same tables as an independent check."""

from tillhouse.functions.text import NULL_MARKERS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?"

# (regex, strptime format) pairs. Each regex captures the date part that its format parses.
_DATE_FORMATS = (
    (r"(\d{4}-\d\d?-\d\d?)", "%Y-%m-%d"),
    (r"(\d\d?/\d\d?/\d{4})", "%d/%m/%Y"),
    (r"(\d\d?/\d\d?/\d{4})", "%m/%d/%Y"),
    (r"(\d{4}/\d\d?/\d\d?)", "%Y/%m/%d"),
    (r"(\d\d?-\d\d?-\d{4})", "%d-%m-%Y"),
    (r"(\d{4}-\d\d?-\d\d?)[ T]" + _TIME_PATTERN, "%Y-%m-%d"),
    (r"(\d{8})", "%Y%m%d"),
    (r"(\d\d?-\d\d?-\d{4})", "%m-%d-%Y"),
    (r"(\d\d?/\d\d?/\d{4}) " + _TIME_PATTERN, "%m/%d/%Y"),
    (r"([A-Za-z]{3} \d\d?, \d{4})", "%b %d, %Y"),
    (rf"(?i)((?:{_MONTHS}) \d\d?, \d{{4}})", "%B %d, %Y"),
)

_COLUMNS = {
    "customers": (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "country",
    ),
    "products": ("product_id", "product_name", "category", "price", "stock"),
    "orders": ("order_id", "customer_id", "order_date", "status"),
    "order_details": ("order_id", "product_id", "quantity", "total_price", "remark"),
}
_REQUIRED_COLUMNS = {
    "customers": ("customer_id", "first_name", "last_name"),
    "products": ("product_id", "product_name", "price"),
    "orders": ("order_id", "customer_id", "order_date"),
    "order_details": ("order_id", "product_id", "quantity", "total_price"),
}
_INTEGER_COLUMN_TYPES = {
    "customer_id": "BIGINT",
    "product_id": "BIGINT",
    "order_id": "BIGINT",
    "stock": "INTEGER",
    "quantity": "INTEGER",
}
_COLUMN_WIDTHS = {
    "phone": 50,
    "status": 50,
    "first_name": 100,
    "last_name": 100,
    "city": 100,
    "country": 100,
    "category": 100,
    "email": 150,
    "product_name": 200,
}


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _clean_column_sql(column: str) -> str:
    cleaned = f"nullif(nullif({_trim_sql(column)}, ''), 'nan')"
    return f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {cleaned} END AS {column}"


def _parse_money_sql(expr: str) -> str:
    number = _trim_sql(f"regexp_replace({expr}, '[$,]', '', 'g')")
    is_number = rf"regexp_full_match({number}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    rounded = f"round(TRY_CAST({number} AS DECIMAL(38,18)), 2)"
    return f"CASE WHEN {is_number} THEN TRY_CAST({rounded} AS DECIMAL(18,2)) END"


def _parse_date_sql(expr: str) -> str:
    parse_exprs = ", ".join(
        f"try_strptime(regexp_extract({_trim_sql(expr)}, '^{pattern}$', 1), '{date_format}')"
        for pattern, date_format in _DATE_FORMATS
    )
    return f"coalesce({parse_exprs})::DATE"


def _cast_column_sql(column: str) -> str:
    column_ref = f"t.{column}"
    if column in _INTEGER_COLUMN_TYPES:
        digits = rf"regexp_extract({column_ref}, '^([+-]?\d+)(\.0*)?$', 1)"
        return f"TRY_CAST({digits} AS {_INTEGER_COLUMN_TYPES[column]})"
    if column.endswith("price"):
        return _parse_money_sql(column_ref)
    return _parse_date_sql(column_ref) if column == "order_date" else column_ref


def _type_violation_sql(column: str) -> str:
    if column in _COLUMN_WIDTHS:
        problem = "too_long"
        condition = f"length(t.{column}) > {_COLUMN_WIDTHS[column]}"
    else:
        problem = "not_whole_number"
        condition = f"t.{column} NOTNULL AND {_cast_column_sql(column)} ISNULL"
    violation = (
        f"{{'column_name': '{column}', 'problem': '{problem}', 'bad_text': t.{column}}}"
    )
    return f"CASE WHEN {condition} THEN {violation} END"


def _build_stage_ctes(feed: str) -> str:
    """Build a CTE for each feed loading stage: valued (cleaned), complete, distinct and loaded."""
    columns = _COLUMNS[feed]
    cast_exprs = ", ".join(
        f"{_cast_column_sql(c)} AS {c}" for c in columns if c != "remark"
    )
    violation_exprs = ", ".join(
        _type_violation_sql(c)
        for c in columns
        if c in _COLUMN_WIDTHS or c in _INTEGER_COLUMN_TYPES
    )
    parse_checks = [
        f"{_cast_column_sql(c)} NOTNULL"
        for c in columns
        if c.endswith(("price", "date"))
    ]
    return f"""
    valued_{feed} AS (SELECT {", ".join(map(_clean_column_sql, columns))}, received_at FROM feed_{feed}),
    complete_{feed} AS (
        FROM valued_{feed} WHERE {" AND ".join(f"{c} NOTNULL" for c in _REQUIRED_COLUMNS[feed])}),
    distinct_{feed} AS (SELECT DISTINCT * EXCLUDE (received_at) FROM complete_{feed}),
    loaded_{feed} AS (
        SELECT {cast_exprs}, list_distinct([{violation_exprs}]) AS findings
        FROM distinct_{feed} t WHERE {" AND ".join(parse_checks) or "true"})"""


def _build_validation_ctes(feed: str, key: str, orphan_condition: str = "false") -> str:
    return f"""
    judged_{feed} AS (
        SELECT *, CASE WHEN len(findings) > 0 THEN 'type'
                       WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'key'
                       WHEN {orphan_condition} THEN 'orphan' END AS reason
        FROM loaded_{feed}),
    {feed} AS (FROM judged_{feed} WHERE reason ISNULL)"""


def _for_each_feed(template: str) -> str:
    return "\nUNION ALL ".join(template.format(feed=feed) for feed in _COLUMNS)


LOADED_FEEDS = ",".join(map(_build_stage_ctes, _COLUMNS))

# Exposes the accepted rows as the customers, products, orders and order_details CTEs.
ACCEPTED_FEEDS = f"""{LOADED_FEEDS},
    {_build_validation_ctes("customers", "customer_id")},
    {_build_validation_ctes("products", "product_id")},
    {_build_validation_ctes("orders", "order_id", "customer_id NOT IN (SELECT customer_id FROM customers)")},
    judged_order_details AS (
        SELECT *, CASE WHEN len(findings) > 0 THEN 'type'
                       WHEN quantity <= 0 THEN 'rule'
                       WHEN order_id NOT IN (SELECT order_id FROM orders)
                         OR product_id NOT IN (SELECT product_id FROM products) THEN 'orphan'
                  END AS reason
        FROM loaded_order_details),
    order_details AS (FROM judged_order_details WHERE reason ISNULL)"""

CLEAN_FEED_TEXT = (
    f"WITH {_build_stage_ctes('order_details')} SELECT * FROM distinct_order_details"
)

NORMALIZE_MONEY = f"""
    SELECT feed, raw_text, {_parse_money_sql("raw_text")} AS amount
    FROM (SELECT 'products' AS feed, price AS raw_text FROM feed_products
          UNION ALL SELECT 'order_details', total_price FROM feed_order_details)
    WHERE amount NOTNULL"""

NORMALIZE_DATES = f"""
    SELECT order_id, raw_text, {_parse_date_sql("raw_text")} AS order_date
    FROM (SELECT order_id, order_date AS raw_text FROM feed_orders)
    WHERE order_date NOTNULL"""

LOAD_CUSTOMERS = f"WITH {_build_stage_ctes('customers')} SELECT * EXCLUDE (findings) FROM loaded_customers"

LOAD_PRODUCTS = f"WITH {_build_stage_ctes('products')} SELECT * EXCLUDE (findings) FROM loaded_products"

LOAD_ORDERS = (
    f"WITH {_build_stage_ctes('orders')} SELECT * EXCLUDE (findings) FROM loaded_orders"
)

LOADED_LINES_WITHOUT_IDS = f"""
    WITH {_build_stage_ctes("order_details")} SELECT * EXCLUDE (findings) FROM loaded_order_details"""

ASSIGN_LINE_KEYS = f"""
    SELECT (SELECT coalesce(max(order_detail_id), 0) FROM db_order_details) + row_number() OVER (
               ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
                        total_price) AS order_detail_id, *
    FROM ({LOADED_LINES_WITHOUT_IDS})"""

# One row per customer and arrival time.
CUSTOMER_VERSIONS = f"""
    WITH {_build_stage_ctes("customers")}
    FROM (SELECT * REPLACE ({_cast_column_sql("customer_id")} AS customer_id) FROM complete_customers t)
    WHERE customer_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, received_at
        ORDER BY first_name, last_name, email NULLS FIRST, phone NULLS FIRST, city NULLS FIRST,
                 country NULLS FIRST) = 1"""

DEDUPE_BY_KEY = f"""
    SELECT * EXCLUDE (received_at) FROM ({CUSTOMER_VERSIONS})
    QUALIFY received_at = max(received_at) OVER (PARTITION BY customer_id)"""

LOAD_AUDIT = f"WITH {LOADED_FEEDS}" + _for_each_feed("""
    SELECT '{feed}' AS feed, n[1] AS rows_read, n[1] - n[2] AS incomplete, n[2] - n[3] AS repeated,
           n[3] - n[4] AS unparseable, n[4] AS rows_loaded
    FROM (SELECT [(SELECT count(*) FROM feed_{feed}), (SELECT count(*) FROM complete_{feed}),
                  (SELECT count(*) FROM distinct_{feed}),
                  (SELECT count(*) FROM loaded_{feed})] AS n)
""")

CHECK_UNIQUE_KEYS = f"""
    WITH {LOADED_FEEDS}
    SELECT feed, key_value, count(*) AS row_count
    FROM (SELECT 'customers' AS feed, customer_id AS key_value FROM loaded_customers
          UNION ALL SELECT 'products', product_id FROM loaded_products
          UNION ALL SELECT 'orders', order_id FROM loaded_orders)
    WHERE key_value NOTNULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS = f"""
    WITH {LOADED_FEEDS}
    SELECT feed, column_name, missing_id, count(*) AS row_count
    FROM (SELECT 'orders' AS feed, 'customer_id' AS column_name, customer_id AS missing_id
          FROM loaded_orders ANTI JOIN loaded_customers USING (customer_id)
          UNION ALL SELECT 'order_details', 'order_id', order_id
          FROM loaded_order_details ANTI JOIN loaded_orders USING (order_id)
          UNION ALL SELECT 'order_details', 'product_id', product_id
          FROM loaded_order_details ANTI JOIN loaded_products USING (product_id))
    WHERE missing_id NOTNULL GROUP BY ALL"""

CHECK_REQUIRED_VALUES = f"WITH {LOADED_FEEDS}" + " UNION ALL".join(
    f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS rows_checked,
           count(*) FILTER ({column} ISNULL) AS missing_rows
    FROM valued_{feed}"""
    for feed, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

EXACT_FEED_PROFILE = f"WITH {LOADED_FEEDS}" + " UNION ALL".join(f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS rows_read,
           count(*) FILTER ({column} ISNULL) AS missing_rows,
           count(DISTINCT {column}) AS distinct_values
    FROM valued_{feed}""" for feed, columns in _COLUMNS.items() for column in columns)

CHECK_VALUE_RULES = f"""
    WITH lines AS ({LOADED_LINES_WITHOUT_IDS})
    SELECT 'quantity_not_positive' AS rule_name, * FROM lines WHERE quantity <= 0
    UNION ALL SELECT 'amount_negative', * FROM lines WHERE total_price < 0"""

CHECK_TYPES_AND_WIDTHS = f"WITH {LOADED_FEEDS}" + _for_each_feed("""
    SELECT '{feed}' AS feed, unnest(findings, recursive := true) FROM loaded_{feed}""")

QUARANTINE_ROWS = f"""
    WITH {ACCEPTED_FEEDS}
    SELECT feed, reason, customer_id, product_id, order_id
    FROM (SELECT 'customers' AS feed, * FROM judged_customers
          UNION ALL BY NAME SELECT 'products' AS feed, * FROM judged_products
          UNION ALL BY NAME SELECT 'orders' AS feed, * FROM judged_orders
          UNION ALL BY NAME SELECT 'order_details' AS feed, * FROM judged_order_details)
    WHERE reason NOTNULL"""

BLOCKED_AMOUNTS_BY_FAULT = f"""
    WITH {ACCEPTED_FEEDS},
    orphans AS (FROM judged_order_details WHERE reason = 'orphan'),
    stranded AS (FROM judged_orders WHERE reason = 'orphan'),
    blocked AS (
        SELECT 'products' AS feed, product_id AS key_value, total_price
        FROM orphans ANTI JOIN products USING (product_id)
        UNION ALL SELECT 'orders', order_id, total_price
        FROM orphans SEMI JOIN products USING (product_id) ANTI JOIN stranded USING (order_id)
        UNION ALL SELECT 'customers', customer_id, total_price
        FROM orphans SEMI JOIN products USING (product_id) JOIN stranded USING (order_id)),
    claims AS (
        SELECT 'products' AS feed, product_id AS key_value, findings FROM loaded_products
        UNION ALL SELECT 'orders', order_id, findings FROM loaded_orders
        UNION ALL SELECT 'customers', customer_id, findings FROM loaded_customers)
    SELECT feed, key_value,
           (SELECT CASE WHEN count(*) = 0 THEN 'missing' WHEN max(len(findings)) > 0 THEN 'type'
                        ELSE 'key' END
            FROM claims c WHERE c.feed = b.feed AND c.key_value = b.key_value) AS fault,
           count(*) AS line_count, sum(total_price)::DECIMAL(28,2) AS amount
    FROM blocked b GROUP BY feed, key_value ORDER BY amount DESC, feed, key_value"""

"""DuckDB SQL equivalents of ``queries`` over the same tables, used as an independent check."""

from tillhouse.feeds.sql import ACCEPTED_FEEDS

STORED_TABLES = """
    customers AS (FROM db_customers), products AS (FROM db_products),
    orders AS (FROM db_orders), order_details AS (FROM db_order_details)"""

SALES = """
    sales AS (
        SELECT order_id, order_date, year(order_date)::INTEGER AS year,
               quarter(order_date)::INTEGER AS quarter, month(order_date)::INTEGER AS month,
               customer_id, first_name || ' ' || last_name AS full_name,
               country AS customer_country, nullif(country, '') AS country,
               nullif(city, '') AS city, product_id, product_name, category, quantity, total_price,
               ((((total_price::DECIMAL(38,2) * 200)::HUGEINT + quantity)
                   // (2 * quantity::HUGEINT))::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) AS unit_price
        FROM order_details JOIN orders USING (order_id) JOIN customers USING (customer_id)
             JOIN products USING (product_id)
        WHERE quantity > 0 AND total_price >= 0)"""

_WITH_SALES = f"WITH {STORED_TABLES}, {SALES}"
_REVENUE = "sum(total_price)::DECIMAL(28,2)"
_UNITS = "sum(quantity)::BIGINT"


def _build_ratio_sql(numerator: str, denominator: str) -> str:
    """Build a six-decimal ratio using integer arithmetic, as DuckDB divides decimals as floats."""
    num, denom = (
        f"(({x})::DECIMAL(34,2) * 100)::HUGEINT" for x in (numerator, denominator)
    )
    millionths = (
        f"sign({num}) * ((2000000 * abs({num}) + {denom}) // (2 * nullif({denom}, 0)))"
    )
    return f"(({millionths})::DECIMAL(30,0) * 0.000001)::DECIMAL(22,6)"


def _build_growth_sql(
    period: str, current: str, previous: str, growth: str, also: str = ""
) -> str:
    return f"""
    SELECT *, {_build_ratio_sql(f"100 * ({current} - {previous})", previous)} AS {growth}
    FROM (SELECT {period}, {also} {_REVENUE} AS {current},
                 lag({_REVENUE}) OVER (ORDER BY {period}) AS {previous}
          FROM sales GROUP BY {period})
    ORDER BY {period}"""


TOTAL_SALES = f"{_WITH_SALES} SELECT {_REVENUE} AS total_ventas_global FROM sales"

AVG_SALE_PER_LINE = f"""{_WITH_SALES}
    SELECT {_build_ratio_sql(_REVENUE, "count(*)")} AS promedio_venta_por_transaccion FROM sales"""

TOTAL_INVOICED = f"""
    SELECT {_REVENUE} AS total_ventas_facturadas
    FROM db_order_details JOIN db_orders USING (order_id)"""

REVENUE_BY_ORDER_STATUS = f"""{_WITH_SALES}
    SELECT *, {_build_ratio_sql("100 * revenue", "sum(revenue) OVER (PARTITION BY year)")} AS share_pct
    FROM (SELECT year, nullif(lower(trim(o.status, ' ')), '') AS status,
                 count(DISTINCT order_id) AS order_count, {_REVENUE} AS revenue
          FROM sales JOIN orders o USING (order_id) GROUP BY 1, 2)"""

SALES_BY_DAY = f"""{_WITH_SALES}
    SELECT order_date AS full_date, count(*) AS total_transacciones, {_REVENUE} AS total_ventas
    FROM sales GROUP BY ALL ORDER BY full_date"""

SALES_BY_MONTH = f"""{_WITH_SALES}
    SELECT year, month, count(*) AS total_transacciones, {_REVENUE} AS total_ventas
    FROM sales GROUP BY ALL ORDER BY year, month"""

SALES_BY_YEAR = f"""{_WITH_SALES}
    SELECT year, count(*) AS total_transacciones, {_REVENUE} AS total_ventas
    FROM sales GROUP BY ALL ORDER BY year"""

MONTHLY_TREND = f"""{_WITH_SALES}
    SELECT year, quarter, month, {_REVENUE} AS ventas_mes
    FROM sales GROUP BY ALL ORDER BY year, month"""

PEAK_MONTHS = f"""{_WITH_SALES}
    SELECT year, month, {_REVENUE} AS ventas_mes
    FROM sales GROUP BY ALL ORDER BY ventas_mes DESC, year, month LIMIT 5"""

REVENUE_YEAR_TO_DATE = f"""{_WITH_SALES}
    SELECT year, month, {_REVENUE} AS ingreso_mes,
           (sum({_REVENUE}) OVER (PARTITION BY year ORDER BY month))::DECIMAL(28,2)
               AS ingreso_acumulado_anual
    FROM sales GROUP BY year, month ORDER BY year, month"""

MONTHLY_GROWTH = _WITH_SALES + _build_growth_sql(
    "year, month", "total_ventas_mes", "ventas_mes_anterior", "crecimiento_pct_mensual"
)

QUARTERLY_GROWTH = _WITH_SALES + _build_growth_sql(
    "year, quarter",
    "total_ventas_trimestre",
    "ventas_trimestre_anterior",
    "crecimiento_pct_trimestral",
)

YEARLY_GROWTH = _WITH_SALES + _build_growth_sql(
    "year", "total_ventas", "ventas_anio_anterior", "crecimiento_porcentual"
)

FEEDS_TO_MONTHLY_GROWTH = f"WITH {ACCEPTED_FEEDS}, {SALES}" + _build_growth_sql(
    "year, month",
    "revenue",
    "previous_revenue",
    "growth_pct",
    also="count(*) AS line_count,",
)

TOP_PRODUCTS = f"""{_WITH_SALES}
    SELECT product_name, {_UNITS} AS unidades_vendidas
    FROM sales GROUP BY ALL ORDER BY unidades_vendidas DESC, product_name LIMIT 5"""

TOP_PRODUCTS_LATEST_YEAR = f"""{_WITH_SALES}
    SELECT product_name, {_UNITS} AS unidades_vendidas, {_REVENUE} AS ingreso_total
    FROM sales WHERE year = (SELECT max(year(order_date)) FROM orders)
    GROUP BY ALL ORDER BY unidades_vendidas DESC, product_name LIMIT 5"""

PRODUCT_REVENUE = f"""{_WITH_SALES}
    SELECT product_name, {_REVENUE} AS ingreso_total
    FROM sales GROUP BY ALL ORDER BY ingreso_total DESC, product_name"""

SLOW_MOVING_PRODUCTS = f"""{_WITH_SALES}
    SELECT product_name, {_UNITS} AS unidades_vendidas, {_REVENUE} AS ingreso_total
    FROM sales GROUP BY ALL ORDER BY unidades_vendidas, ingreso_total, product_name"""

PRODUCT_DEMAND = f"""{_WITH_SALES}
    SELECT year, month, {_UNITS} AS unidades_vendidas, {_REVENUE} AS ingreso_mensual
    FROM sales WHERE product_name = 'Statement' GROUP BY ALL ORDER BY year, month"""

PRODUCT_AVG_PRICE = f"""{_WITH_SALES}
    SELECT product_name, {_build_ratio_sql("sum(unit_price)", "count(*)")} AS precio_promedio_venta
    FROM sales GROUP BY product_name ORDER BY precio_promedio_venta DESC, product_name"""

PRODUCT_SEASONALITY = f"""{_WITH_SALES}
    SELECT product_name, month, {_UNITS} AS unidades_vendidas
    FROM sales GROUP BY ALL ORDER BY product_name, month"""

BEST_SELLER_SEASONALITY = f"""{_WITH_SALES},
    months AS (
        SELECT product_name, unidades_vendidas, unnest(range(1, 13))::INTEGER AS month
        FROM ({TOP_PRODUCTS})),
    own AS (SELECT product_name, month, {_UNITS} AS own_units FROM sales GROUP BY ALL),
    overall AS (SELECT month, {_UNITS} AS all_units FROM sales GROUP BY ALL)
    SELECT product_name, month, coalesce(own_units, 0) AS units,
           {_build_ratio_sql("100 * coalesce(own_units, 0)", "unidades_vendidas")} AS share_pct,
           {_build_ratio_sql("100 * coalesce(all_units, 0)", "SELECT sum(all_units) FROM overall")}
               AS overall_share_pct
    FROM months LEFT JOIN own USING (product_name, month) LEFT JOIN overall USING (month)"""

STOCK_ROTATION = f"""{_WITH_SALES},
    sold AS (
        SELECT product_id, max(order_date) AS last_sale_date,
               sum(quantity) FILTER (order_date >= (SELECT max(order_date) - 364 FROM sales)) AS n
        FROM sales GROUP BY product_id)
    SELECT product_id, product_name, stock, last_sale_date, coalesce(n, 0)::BIGINT AS recent_units,
           CASE WHEN stock > 0 THEN {_build_ratio_sql("coalesce(n, 0)", "stock")} END AS rotation
    FROM products LEFT JOIN sold USING (product_id)"""

CATEGORY_GAP = f"""{_WITH_SALES}
    SELECT *, (ventas_categoria - lag(ventas_categoria) OVER (
                   ORDER BY ventas_categoria DESC, category NULLS FIRST))::DECIMAL(28,2)
                   AS diferencia_vs_categoria_anterior
    FROM (SELECT category, {_REVENUE} AS ventas_categoria FROM sales GROUP BY ALL)
    ORDER BY ventas_categoria DESC, category NULLS FIRST"""

CATEGORY_SHARE = f"""{_WITH_SALES}
    SELECT *, {_build_ratio_sql("100 * total_categoria", "SELECT sum(total_price) FROM sales")}
                  AS porcentaje_del_total
    FROM (SELECT category, {_REVENUE} AS total_categoria FROM sales GROUP BY ALL)
    ORDER BY total_categoria DESC, category NULLS FIRST"""

CATEGORY_SAME_MONTH_LAST_YEAR = f"""{_WITH_SALES},
    months AS (SELECT category, year, month, {_REVENUE} AS revenue FROM sales GROUP BY ALL)
    SELECT m.*, p.revenue AS revenue_last_year,
           {_build_ratio_sql("100 * (m.revenue - p.revenue)", "p.revenue")} AS growth_pct
    FROM months m LEFT JOIN months p
      ON p.category IS NOT DISTINCT FROM m.category AND p.year = m.year - 1 AND p.month = m.month"""

SORTED_AMOUNTS_BY_CATEGORY = f"""{_WITH_SALES}
    SELECT category, list(total_price ORDER BY total_price) AS amounts FROM sales GROUP BY ALL"""

TOP_CUSTOMERS = f"""{_WITH_SALES}
    SELECT full_name, count(*) AS numero_compras
    FROM sales GROUP BY ALL ORDER BY numero_compras DESC, full_name LIMIT 5"""

CUSTOMER_REVENUE = f"""{_WITH_SALES}
    SELECT full_name, {_UNITS} AS volumen_comprado, {_REVENUE} AS ingreso_generado
    FROM sales GROUP BY ALL ORDER BY ingreso_generado DESC, full_name"""

CUSTOMER_AVG_UNITS = f"""{_WITH_SALES}
    SELECT full_name, {_build_ratio_sql(_UNITS, "count(*)")} AS promedio_productos_por_transaccion
    FROM sales GROUP BY full_name ORDER BY 2 DESC, full_name"""

CUSTOMER_AVG_SALE = f"""{_WITH_SALES}
    SELECT full_name, {_build_ratio_sql(_REVENUE, "count(*)")} AS promedio_venta_por_cliente
    FROM sales GROUP BY full_name ORDER BY 2 DESC, full_name"""

TOP_CUSTOMER_SHARE = f"""{_WITH_SALES}
    SELECT {_build_ratio_sql("100 * sum(revenue) FILTER (place <= 5)", "sum(revenue)")}
               AS porcentaje_top_5_clientes
    FROM (SELECT {_REVENUE} AS revenue, row_number() OVER (ORDER BY {_REVENUE} DESC) AS place
          FROM sales GROUP BY customer_id)"""

CUSTOMER_CONCENTRATION = f"""{_WITH_SALES}
    SELECT *, {_build_ratio_sql("100 * cumulative_revenue", "SELECT sum(total_price) FROM sales")}
                  AS cumulative_pct
    FROM (SELECT customer_id, row_number() OVER ranking AS rank_no, {_REVENUE} AS revenue,
                 (sum({_REVENUE}) OVER ranking)::DECIMAL(28,2) AS cumulative_revenue
          FROM sales GROUP BY customer_id
          WINDOW ranking AS (ORDER BY {_REVENUE} DESC, customer_id))"""

SALES_BY_SEGMENT = f"""{_WITH_SALES}
    SELECT coalesce(customer_country, 'SinPais') AS pais, 'General' AS tipo_cliente,
           count(*) AS transacciones, {_UNITS} AS unidades, {_REVENUE} AS ingreso_total
    FROM sales GROUP BY customer_country ORDER BY ingreso_total DESC, pais"""

SALES_BY_LOCATION = f"""{_WITH_SALES}
    SELECT coalesce(s.country, 'SinPais') AS country, 'SinRegion' AS region,
           coalesce(s.city, 'SinCiudad') AS city,
           {_UNITS} AS volumen_unidades, {_REVENUE} AS ingreso_total
    FROM sales s GROUP BY s.country, s.city ORDER BY ingreso_total DESC, 1, 3"""

REGION_PERFORMANCE = f"""{_WITH_SALES}
    SELECT country AS region_analitica, city, {_REVENUE} AS ingreso_total,
           {_UNITS} AS unidades_vendidas
    FROM sales GROUP BY ALL ORDER BY ingreso_total DESC, 1 NULLS FIRST, 2 NULLS FIRST"""

TOP_PRODUCTS_BY_COUNTRY_YEAR = f"""{_WITH_SALES}
    SELECT country, year,
           (row_number() OVER (PARTITION BY country, year ORDER BY {_UNITS} DESC, product_name))
               ::INTEGER AS rank_no,
           product_name, {_UNITS} AS units, {_REVENUE} AS revenue
    FROM sales GROUP BY country, year, product_name QUALIFY rank_no <= 5"""

SALES_BY_PRODUCT_CUSTOMER_MONTH = f"""{_WITH_SALES}
    SELECT product_name, full_name, year, month, {_REVENUE} AS total_ventas
    FROM sales GROUP BY ALL ORDER BY year, month, total_ventas DESC, product_name, full_name"""

PERIOD_PLACE_SUBTOTALS = f"""{_WITH_SALES}
    SELECT CASE grouping(year, quarter, month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
           END AS period_level,
           CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all'
           END AS place_level,
           year, quarter, month, country, city, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, {_UNITS} AS units, {_REVENUE} AS revenue
    FROM sales GROUP BY ROLLUP (year, quarter, month), ROLLUP (country, city)
    HAVING count(*) > 0"""

EXACT_BUYERS_BY_SEGMENT = f"""{_WITH_SALES}
    SELECT ['country_year', 'country', 'year', 'all'][grouping(country, year) + 1] AS group_level,
           country, year, count(*) AS line_count, count(DISTINCT customer_id) AS buyer_count,
           count(DISTINCT order_id) AS order_count
    FROM sales GROUP BY CUBE (country, year) HAVING count(*) > 0"""

SALES_DETAIL = """
    SELECT order_id, first_name, last_name, product_name, quantity, total_price, order_date, status
    FROM db_order_details JOIN db_orders USING (order_id) JOIN db_customers USING (customer_id)
         JOIN db_products USING (product_id)"""

INVOICE_RECONCILIATION = """
    WITH lines AS (
        SELECT order_id, order_date, total_price,
               CASE WHEN total_price < 0 THEN 'refund'
                    WHEN quantity <= 0
                      OR product_id NOT IN (SELECT product_id FROM db_products)
                      OR customer_id NOT IN (SELECT customer_id FROM db_customers) THEN 'other'
                    ELSE 'sale' END AS kind
        FROM db_order_details JOIN db_orders USING (order_id))
    SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
           count(DISTINCT order_id) AS invoice_count, sum(total_price)::DECIMAL(28,2) AS invoiced,
           sum(if(kind = 'sale', total_price, 0))::DECIMAL(28,2) AS revenue,
           sum(if(kind = 'refund', total_price, 0))::DECIMAL(28,2) AS refunds,
           sum(if(kind = 'other', total_price, 0))::DECIMAL(28,2) AS other_excluded,
           count(DISTINCT order_id) FILTER (order_id IN (
               SELECT order_id FROM lines WHERE kind <> 'sale'
               GROUP BY order_id HAVING sum(total_price) <> 0)) AS differing_invoices
    FROM lines GROUP BY 1, 2 ORDER BY 1, 2"""

"""DuckDB reference SQL to independently validate the exactly computable outputs of ``queries``."""

from tillhouse.reports.sql import SALES, STORED_TABLES

CUSTOMER_FEATURES = f"""
    WITH {STORED_TABLES}, {SALES}
    SELECT customer_id,
           ((SELECT max(order_date) FROM sales) - max(order_date))::INTEGER AS recency_days,
           count(*) AS purchases, sum(total_price)::DECIMAL(28,2) AS revenue
    FROM sales GROUP BY customer_id"""

# The baseline forecast is the category's mean over the twelve months before the six-month holdout.
HELD_OUT_DEMAND_WITH_BASELINE = f"""
    WITH {STORED_TABLES}, {SALES},
    aged AS (
        SELECT category, quantity, max(year * 12 + month - 1) OVER () AS latest,
               latest - (year * 12 + month - 1) AS age
        FROM sales),
    held_out AS (
        SELECT category, latest, sum(if(age < 18, quantity, 0)) / 12 AS yardstick,
               unnest(range(6)) AS months_back
        FROM aged WHERE age >= 6 GROUP BY category, latest)
    SELECT category, ((latest - months_back) // 12)::INTEGER AS year,
           ((latest - months_back) % 12 + 1)::INTEGER AS month,
           (SELECT coalesce(sum(quantity), 0) FROM aged a
            WHERE a.category IS NOT DISTINCT FROM h.category AND a.age = h.months_back)::BIGINT
               AS actual_units,
           yardstick
    FROM held_out h"""

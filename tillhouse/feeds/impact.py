"""Rank a delivery's data quality errors by impact to prioritize fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds.screening import Screening
from tillhouse.operators.frames import union_with_label
from tillhouse.schema import FEEDS

_ROOT_CAUSE_SQL = """
    CASE WHEN has_product IS NULL THEN struct('products' AS feed, product_id AS key_value)
         WHEN customer_id IS NULL THEN struct('orders' AS feed, order_id AS key_value)
         ELSE struct('customers' AS feed, customer_id AS key_value) END AS cause"""


def compute_blocked_amounts(screening: Screening) -> DataFrame:
    """Total the valid order lines blocked by each rejected or missing customer, product or order.

    Each line is attributed to one root cause: its product if that is rejected or missing, otherwise
    its order, or the order's customer if the order itself is valid. ``fault`` is ``type``, ``key``
    or ``missing``. Results are sorted by ``amount`` in descending order.
    """
    validated_feeds = screening.judged
    products_df = screening.accepted("products").selectExpr(
        "product_id", "true AS has_product"
    )
    orphan_orders_df = (
        validated_feeds["orders"]
        .filter("reason = 'orphan'")
        .select("order_id", "customer_id")
    )
    blocked_df = (
        validated_feeds["order_details"]
        .filter("reason = 'orphan'")
        .join(products_df, "product_id", "left")
        .join(orphan_orders_df, "order_id", "left")
        .selectExpr(_ROOT_CAUSE_SQL, "total_price")
        .groupBy("cause.feed", "cause.key_value")
        .agg(F.expr("count(*) AS line_count"), F.expr("sum(total_price) AS amount"))
    )
    return (
        blocked_df.join(
            _find_direct_rejections(screening), ["feed", "key_value"], "left"
        )
        .selectExpr(
            "feed",
            "key_value",
            "nvl(fault, 'missing') AS fault",
            "line_count",
            "amount",
        )
        .orderBy(F.desc("amount"), "feed", "key_value")
    )


def _find_direct_rejections(screening: Screening) -> DataFrame:
    """Return one row per ID rejected for a type or key violation; type takes precedence."""
    rejections = {
        name: screening.judged[name]
        .filter("reason IN ('type', 'key')")
        .selectExpr(f"{feed.table.key} AS key_value", "reason")
        for name, feed in FEEDS.items()
        if feed.has_key
    }
    fault_expr = F.expr("IF(any(reason = 'type'), 'type', 'key') AS fault")
    return (
        union_with_label(rejections, "feed")
        .groupBy("feed", "key_value")
        .agg(fault_expr)
    )

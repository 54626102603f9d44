"""RFM customer segmentation (recency, purchases, revenue) using k-means over all buyers."""

from fractions import Fraction
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.kmeans import KMeans
from tillhouse.reports.sales import Sales
from tillhouse.scratch import checkpoint_df

# Recency differs from the negated epoch day only by a constant, which standardization removes.
_FEATURES = {
    "recency_score": "-unix_date(last_sale_date)",
    "purchases_score": "ln(purchases)",
    "revenue_score": "ln(1 + revenue)",
}

# Decimal sums are exact, so they do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(17,9)"


def customer_segments(sales: Sales, num_segments: int = 4) -> DataFrame:
    """Return each buyer's ``recency_days``, ``purchases``, ``revenue`` and ``segment_no``.

    There are at most ``num_segments`` segments, numbered from 1 by descending mean revenue.
    """
    buyers = checkpoint_df(
        sales.totals("customer_id").selectExpr(
            "customer_id", "last_sale_date", "line_count AS purchases", "revenue"
        )
    )
    buyers = checkpoint_df(buyers.withColumns(_standardize_features(buyers)))
    model = KMeans("customer_id", list(_FEATURES), num_segments)
    clustered = buyers.withColumn("cluster", model.nearest(model.fit(buyers)))

    agg_exprs = (F.avg("revenue"), F.unix_date(F.max("last_sale_date")))
    cluster_stats = clustered.groupBy("cluster").agg(*agg_exprs).collect()
    ranking = [
        cluster
        for cluster, _, _ in sorted(cluster_stats, key=lambda row: (-row[1], row[0]))
    ]
    latest_day = max((day for _, _, day in cluster_stats), default=0)
    return clustered.select(
        "customer_id",
        (latest_day - F.unix_date("last_sale_date")).alias("recency_days"),
        "purchases",
        "revenue",
        F.array_position(F.lit(ranking), F.col("cluster"))
        .cast("int")
        .alias("segment_no"),
    )


def _standardize_features(buyers: DataFrame) -> dict[str, Column]:
    """Build a z-score column for each feature. Constant features map to 0."""
    exprs = {
        name: f"CAST({feature} AS {_EXACT_DECIMAL_TYPE})"
        for name, feature in _FEATURES.items()
    }
    sum_exprs = (
        f"struct(sum({expr}), sum({expr} * {expr}))" for expr in exprs.values()
    )
    count, *moments = buyers.selectExpr("count(*)", *sum_exprs).first()
    z_scores = {}
    for (name, expr), (total, sum_squares) in zip(exprs.items(), moments):
        mean = Fraction(total) / count if count else 0
        variance = Fraction(sum_squares) / count - mean**2 if count else 0
        z_score = f"({expr} - {float(mean)}D) / {sqrt(variance)}D" if variance else "0D"
        z_scores[name] = F.expr(z_score)
    return z_scores

"""Monthly demand forecast per category: shop-wide trend multiplied by category seasonality.

The history is split into 12-month years ending at the forecast start; the earliest may be partial.
The shop's monthly units are decomposed into a level per year and a seasonal factor per calendar
month, and a linear trend over the levels gives next year's level. A category's seasonal share is
its fraction of the level in the same calendar month. That estimate is noisy at low volumes, so it
is shrunk towards the category's average share scaled by the shop's seasonality.

Every month with sales is a weighted observation. The weight decays with age, and is damped for
outliers far above the same calendar month in other years, such as those caused by one very large
order. Peaks that recur every year are not damped.

Months are indexed by ``ahead``, their offset from the first forecast month, so past months are
negative. Only the shop's monthly totals are collected to the driver; category data stays in Spark.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_local_df
from tillhouse.reports.sales import Sales
from tillhouse.scratch import checkpoint_df

# Expected historical units at which category and shop seasonality are weighted equally.
_EQUAL_WEIGHT_UNITS = 200

# Weight decay factor per year of age.
_YEARLY_DECAY = 0.8

# A month is damped above this multiple of the value expected from the same month in other years.
# If no other year has that month, it is compared with its own year using the looser threshold.
_OUTLIER_FACTOR = 2
_UNSEEN_FACTOR = 10

# Fraction of the best-observed calendar month's weight that a month needs to avoid imputation.
_MIN_OBSERVED = 0.25

_FIT_ITERATIONS = 10


@dataclass(frozen=True)
class _ShopHistory:
    """The shop's past months with sales: ``ahead``, ``units``, ``weight`` and yearly ``level``."""

    months: pd.DataFrame

    @classmethod
    def before(cls, start: int, totals: dict[int, int]) -> "_ShopHistory":
        rows = sorted(
            (period - start, units)
            for period, units in totals.items()
            if period < start
        )
        history = pd.DataFrame(rows, columns=["ahead", "units"], dtype="int64")
        history["year"], history["season"] = divmod(history.ahead, 12)
        history["weight"] = _YEARLY_DECAY ** (
            history.year.max() - history.year
        ) * _compute_damping_weights(history)

        def compute_weighted_ratio(
            group_col: str, base: pd.Series | float
        ) -> pd.Series:
            weighted = history.assign(
                sold=history.weight * history.units, base=history.weight * base
            )
            grouped = weighted.groupby(group_col)
            return grouped.sold.transform("sum") / grouped.base.transform("sum")

        history["level"] = 1.0
        for _ in range(_FIT_ITERATIONS):
            history["level"] = compute_weighted_ratio(
                "year", compute_weighted_ratio("season", history.level)
            ).fillna(0)
        return cls(history)

    def by_season(self, column: str) -> list[float]:
        """Return a column's weighted sum per calendar month, from the first forecast month on."""
        history = self.months
        return (
            np.bincount(history.season, history.weight * history[column], 12)
            .astype(float)
            .tolist()
        )

    def next_level(self) -> float:
        history = self.months
        if history.empty:
            return 0.0
        mean_year, mean_level = (
            np.average(history[name], weights=history.weight)
            for name in ("year", "level")
        )
        # Regularize by one month's weight so that a barely observed second year cannot set a trend.
        sum_squares = (history.weight * (history.year - mean_year) ** 2).sum() + 1
        slope = (
            history.weight * (history.year - mean_year) * (history.level - mean_level)
        ).sum() / sum_squares
        return float(max(0, mean_level + slope * (history.year.max() + 1 - mean_year)))


def backtest_demand(sales: Sales, horizon: int = 6) -> DataFrame:
    """Hold out the last ``horizon`` months (1 to 12) of sales and forecast them from earlier data.

    Returns ``actual_units`` and ``forecast_units`` per category and held-out month. Categories
    without earlier sales are excluded.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the forecast reaches 1 to 12 months ahead")
    monthly = checkpoint_df(
        sales.totals("category", "year", "month").selectExpr(
            "category", "year * 12 + month - 1 AS period", "units"
        )
    )
    totals = dict(monthly.groupBy("period").sum("units").collect())
    start = max(totals, default=0) - horizon + 1
    shop_history = _ShopHistory.before(start, totals)
    weight_rows = list(zip(shop_history.months.ahead, shop_history.months.weight))
    weights = create_local_df(
        monthly.sparkSession, weight_rows, "ahead int, weight double"
    )

    categories = (
        monthly.withColumn("ahead", F.col("period") - start)
        .join(weights, "ahead", "left")
        # Decimal sums are order-independent, which keeps the forecast deterministic.
        .withColumn("weighted", F.expr("CAST(units * nvl(weight, 0) AS decimal(28,9))"))
        .groupBy("category")
        .agg(
            F.expr("min(ahead) < 0 AS has_history"),
            F.expr("double(sum(weighted)) AS past_units"),
            _sum_per_month("weighted", "pmod(ahead, 12)", horizon).alias(
                "season_units"
            ),
            _sum_per_month("units", "ahead", horizon).alias("actuals"),
        )
        .where("has_history")
        .selectExpr("*", "posexplode(actuals) AS (ahead, actual_units)")
    )
    return categories.select(
        "category",
        F.expr(f"int(({start} + ahead) DIV 12) AS year"),
        F.expr(f"({start} + ahead) % 12 + 1 AS month"),
        "actual_units",
        _build_forecast_column(shop_history).alias("forecast_units"),
    )


def _compute_damping_weights(history: pd.DataFrame) -> pd.Series:
    """Return a weight in [0, 1] per month, from a median polish of log units by year and season."""
    full_months = history[1:]
    log_units = np.log(full_months.units)
    seasonal_effect = 0
    for _ in range(_FIT_ITERATIONS):
        detrended = log_units - (log_units - seasonal_effect).groupby(
            full_months.year
        ).transform("quantile", 0.5, "lower")
        seasonal_effect = detrended.groupby(full_months.season).transform(
            "quantile", 0.5, "lower"
        )
    observed_once = ~full_months.season.duplicated(keep=False)
    threshold = (seasonal_effect + np.log(_OUTLIER_FACTOR)).mask(
        observed_once, np.log(_UNSEEN_FACTOR)
    )
    # The first month may be partial, so it is excluded from the baseline and also damped when low.
    first_residual = (np.log(history.units[:1]) - log_units[:11].median()).fillna(0)
    excess = pd.concat(
        [
            np.maximum(-first_residual, first_residual - np.log(_UNSEEN_FACTOR)),
            detrended - threshold,
        ]
    )
    return np.exp(-2 * excess.clip(lower=0))


def _build_forecast_column(shop_history: _ShopHistory) -> Column:
    units = shop_history.by_season("units")
    levels = shop_history.by_season("level")
    mean_share = F.try_divide("past_units", F.lit(sum(levels)))
    expected = F.try_divide("past_units", F.lit(sum(units))) * F.get(
        F.lit(units), "ahead"
    )
    category_weight = expected / (expected + _EQUAL_WEIGHT_UNITS)
    blended = (
        category_weight * F.get("season_units", "ahead")
        + (1 - category_weight) * expected
    )
    # Impute missing or heavily damped calendar months using the category's average share.
    observed_level = F.get(F.lit(levels), "ahead")
    imputed_level = F.greatest(max(levels) * _MIN_OBSERVED - observed_level, F.lit(0))
    share = F.try_divide(
        blended + mean_share * imputed_level, observed_level + imputed_level
    )
    return F.round(shop_history.next_level() * F.coalesce(share, F.lit(0)), 3)


def _sum_per_month(value_col: str, month_expr: str, horizon: int) -> Column:
    """Build an array with the sum of ``value_col`` per forecast month, keyed by ``month_expr``."""
    sum_exprs = (
        f"sum(IF({month_expr} = {month}, {value_col}, 0))" for month in range(horizon)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")

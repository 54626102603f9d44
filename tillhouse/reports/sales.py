"""Sales query layer for reports, backed by either the warehouse or the operational tables.

A report specifies its grouping attributes, and only the joins they require are performed:

    calendar    full_date, year, quarter, month
    order       order_id
    product     product_key, product_id, product_name, category
    customer    customer_key, customer_id, full_name, customer_country, customer_type
    location    country, region, city, region_or_country (null if unknown)
    source      source_id, source_type (warehouse only)
"""

from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_of_key
from tillhouse.operators.frames import Frames
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.schema import MONEY_TOTAL
from tillhouse.scratch import materialize
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.dimensions import customer_members
from tillhouse.warehouse.fact import IS_SALE, UNIT_PRICE

_DIMENSION_ATTRIBUTES = {
    "product_key": ("product_id", "product_name", "category"),
    "customer_key": ("customer_id", "full_name", "customer_country", "customer_type"),
    "location_key": ("country", "region", "city", "region_or_country"),
    "source_id": ("source_type",),
}
_KEY_BY_ATTRIBUTE = {
    name: key for key, names in _DIMENSION_ATTRIBUTES.items() for name in names
}

_CALENDAR_EXPRS = [
    f"{part}(full_date) AS {part}" for part in ("year", "quarter", "month")
]
_LOCATION_EXPRS = (
    *(f"nullif({part}, '') AS {part}" for part in ("country", "region", "city")),
    "coalesce(nullif(region, ''), nullif(country, '')) AS region_or_country",
)
_CUSTOMER_EXPRS = (
    "customer_id_source AS customer_id",
    "full_name",
    "country AS customer_country",
    "customer_type",
)

_BUYER_KEYS = ("customer_key", "location_key")
_SALE_COLUMNS = (
    "order_id",
    "product_id AS product_key",
    "quantity",
    f"{UNIT_PRICE} AS unit_price",
    "total_price AS sales_amount",
)

# Aggregate expressions for each measure: one over sales lines, one for re-aggregating subtotals.
_SALES_AGGREGATES = {
    "line_count": "count(*)",
    "units": "sum(quantity)",
    "revenue": "sum(sales_amount)",
    "unit_price_sum": "sum(unit_price)",
    "last_sale_date": "max(full_date)",
}
_SUBTOTAL_AGGREGATES = {
    "line_count": "nvl(sum(line_count), 0)",
    "units": "sum(units)",
    "revenue": f"CAST(sum(revenue) AS {MONEY_TOTAL})",
    "unit_price_sum": "sum(unit_price_sum)",
    "last_sale_date": "max(last_sale_date)",
}

# Skew threshold: customer names with more sales lines than this are salted, so that they are
# aggregated by multiple tasks even within a single period.
_GREAT_BUYER_LINES = 250_000

AggregationInput = tuple[DataFrame, Mapping[str, str]]


class Sales(ABC):
    """Base class for listing sales or aggregating them by any combination of attributes."""

    _measures = _SALES_AGGREGATES
    _product_table: str
    _product_keys: KeyRanges | None = None

    def __init__(self, tables: Frames):
        self.tables = tables

    def lines(self, *attributes: str) -> DataFrame:
        """Return the attributes, ``quantity``, ``unit_price`` and ``sales_amount`` of each sale."""
        sales = self._sales(_get_dimension_keys(attributes))
        return sales.selectExpr(*attributes, "quantity", "unit_price", "sales_amount")

    def totals(self, *attributes: str, where: Column | None = None) -> DataFrame:
        """Aggregate sales by the given attributes, or return the grand total if none are given.

        Groups without sales are omitted. The measures are ``line_count``, ``units``, ``revenue``,
        ``unit_price_sum`` and ``last_sale_date``; Spark prunes any that are unused. ``where`` may
        filter on calendar attributes.
        """
        join_keys = _get_dimension_keys(attributes)
        # If all attributes come from one dimension, pre-aggregating by its key reduces even a hot
        # key to one row before the join. Finer grains shrink too little to justify a second
        # aggregation.
        preaggregate = len(join_keys) == 1 and all(
            name in _KEY_BY_ATTRIBUTE for name in attributes
        )
        sales, measures = (
            self._summands([], join_keys)
            if preaggregate
            else self._summands(join_keys, [])
        )
        if where is not None:
            sales = sales.filter(where)
        if not preaggregate:
            return self._summed(sales, attributes, measures)
        subtotals = _aggregate(sales, join_keys, measures)
        enriched_df = subtotals.join(self._dimension(*join_keys), join_keys)
        return _aggregate(
            enriched_df,
            attributes,
            {name: _SUBTOTAL_AGGREGATES[name] for name in measures},
        )

    def orders(self, *attributes: str) -> DataFrame:
        """Return ``line_count``, ``units``, ``revenue`` and the attributes per order with sales.

        Only order-level attributes are allowed, which excludes product attributes.
        """
        return self.totals("order_id", *attributes)

    def of_product(self, product_name: str) -> "Sales":
        """Return sales filtered by exact product name, scanning only the matching key ranges."""
        filtered_sales = copy(self)
        matching_products = self.tables[self._product_table].filter(
            F.col("product_name") == product_name
        )
        filtered_sales.tables = ChainMap(
            {self._product_table: materialize(matching_products)}, self.tables
        )
        filtered_sales._product_keys = KeyRanges.around(
            filtered_sales._dimension("product_key"), "product_key"
        )
        return filtered_sales

    @abstractmethod
    def in_latest_year(self) -> Column:
        """Return a predicate for the latest year with orders, in a form that allows pruning."""

    @abstractmethod
    def invoiced_amounts(self) -> DataFrame:
        """Return a DataFrame whose ``amount`` column sums to the total invoiced amount."""

    def _summands(
        self, join_keys: Sequence[str], deferred_keys: Sequence[str]
    ) -> AggregationInput:
        """Return the rows to aggregate, joined as in ``_sales``, and their measure expressions."""
        return self._sales(join_keys, deferred_keys), self._measures

    def _summed(
        self, df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate a DataFrame that already contains all grouping columns."""
        return _aggregate(df, group_cols, measures)

    @abstractmethod
    def _sales(
        self, join_keys: Sequence[str], deferred_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return sales with key, order and calendar columns, joined to dimensions on ``join_keys``.

        ``deferred_keys`` lists the keys of the dimensions that the caller will join later.
        """

    @abstractmethod
    def _dimension(self, key: str) -> DataFrame:
        """Return the dimension for a fact table foreign key, with the key and its attributes."""


class WarehouseSales(Sales):
    """Sales backed by the star schema in a store snapshot. Use this for repeated reporting."""

    _product_table = "dim_product"

    def __init__(self, tables: Frames):
        super().__init__(tables)
        self._snapshot = tables if isinstance(tables, Snapshot) else None

    def summarized(
        self, grain: Sequence[str], measures: Sequence[str] = (*_SALES_AGGREGATES,)
    ) -> Sales:
        """Pre-aggregate sales by keys and calendar attributes for reuse across ``totals`` calls."""
        subtotals = self.totals(*grain).select(*grain, *measures)
        return _PreaggregatedSales(self.tables, materialize(subtotals, dense=True))

    def in_latest_year(self) -> Column:
        return F.col("year") == self.tables["dim_date"].agg(F.max("year")).scalar()

    def invoiced_amounts(self) -> DataFrame:
        return self.tables["invoices"].selectExpr("total_amount AS amount")

    def _summed(
        self, df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
    ) -> DataFrame:
        if not {"full_name", "product_name"} <= {*group_cols}:
            return super()._summed(df, group_cols, measures)
        # Most customer-product groups have a single row, so map-side aggregation saves nothing.
        # Co-locating a customer's rows lets the repeated name compress well in the shuffle.
        skewed_customers = self.totals("full_name").filter(
            F.col("line_count") > _GREAT_BUYER_LINES
        )
        skewed_names = materialize(
            skewed_customers.selectExpr("full_name AS great_name")
        )
        partition_cols = [
            "_spread",
            *(name for name in group_cols if name != "product_name"),
        ]
        flagged_df = df.join(skewed_names, F.expr("full_name = great_name"), "left")
        salt = F.expr("IF(full_name <=> great_name, hash(product_name), 0)")
        salted_df = (
            flagged_df.withColumn("_spread", salt)
            .select(
                *partition_cols,
                *(name for name in df.columns if name not in partition_cols),
            )
            .repartition(*partition_cols)
        )
        return _aggregate(salted_df, ["_spread", *group_cols], measures).drop("_spread")

    def _sales(
        self, join_keys: Sequence[str], deferred_keys: Sequence[str] = ()
    ) -> DataFrame:
        sales = self._fact()
        if self._product_keys:
            sales = sales.filter(self._product_keys.hold("product_key"))
            if "product_key" not in (*join_keys, *deferred_keys):
                sales = sales.join(
                    self._dimension("product_key"), "product_key", "left_semi"
                )
        for key in join_keys:
            sales = sales.join(self._dimension(key), key)
        return sales

    def _dimension(self, key: str) -> DataFrame:
        if key == "product_key":
            return self.tables["dim_product"].withColumnRenamed(
                "product_id_source", "product_id"
            )
        if key == "customer_key":
            return self.tables["dim_customer"].selectExpr(key, *_CUSTOMER_EXPRS)
        if key == "source_id":
            return self.tables["dim_source"]
        return self.tables["dim_location"].selectExpr(key, *_LOCATION_EXPRS)

    def _fact(self) -> DataFrame:
        """Return the fact table. In a store, ``year`` is a partition column, enabling pruning."""
        if self._snapshot is None:
            fact = self.tables["fact_sales"].selectExpr(
                "*", "int(date_key DIV 10000) AS year"
            )
        else:
            fact = self._snapshot.with_partition_columns("fact_sales")
        fact_with_date = fact.withColumn("full_date", date_of_key("date_key"))
        return fact_with_date.selectExpr(
            "*", "order_id_source AS order_id", *_CALENDAR_EXPRS[1:]
        )


class _PreaggregatedSales(WarehouseSales):
    """Warehouse sales backed by pre-aggregated subtotals instead of the fact table."""

    def __init__(self, tables: Frames, subtotals: DataFrame):
        super().__init__(tables)
        self._subtotals = subtotals
        self._measures = {
            c: _SUBTOTAL_AGGREGATES[c]
            for c in subtotals.columns
            if c in _SUBTOTAL_AGGREGATES
        }

    def _fact(self) -> DataFrame:
        return self._subtotals


class OperationalSales(Sales):
    """Sales backed by the customers, products, orders and order_details tables.

    Source IDs are used in place of surrogate keys. Results match those of a freshly built
    warehouse, but the joins are recomputed for every query.
    """

    _product_table = "products"

    def in_latest_year(self) -> Column:
        latest_year_start = self.tables["orders"].selectExpr(
            "trunc(max(order_date), 'year')"
        )
        return F.col("full_date") >= latest_year_start.scalar()

    def invoiced_amounts(self) -> DataFrame:
        lines = self.tables["order_details"].join(
            self.tables["orders"], "order_id", "left_semi"
        )
        return lines.selectExpr("total_price AS amount")

    def orders(self, *attributes: str) -> DataFrame:
        orders, _ = self._summands(_get_dimension_keys(attributes), [])
        return orders.select("order_id", "line_count", "units", "revenue", *attributes)

    def _summands(
        self, join_keys: Sequence[str], deferred_keys: Sequence[str]
    ) -> AggregationInput:
        if "product_key" in (*join_keys, *deferred_keys):
            return super()._summands(join_keys, deferred_keys)
        # All requested attributes are order-level, so aggregate the lines before joining to orders.
        lines = self._lines().join(self._dimension("product_key"), "product_key")
        line_measures = {
            name: sql
            for name, sql in _SALES_AGGREGATES.items()
            if name != "last_sale_date"
        }
        orders = self._orders(join_keys, deferred_keys)
        orders = orders.selectExpr("*", "full_date AS last_sale_date", *_CALENDAR_EXPRS)
        return (
            _aggregate(lines, ["order_id"], line_measures).join(orders, "order_id"),
            _SUBTOTAL_AGGREGATES,
        )

    def _sales(
        self, join_keys: Sequence[str], deferred_keys: Sequence[str] = ()
    ) -> DataFrame:
        # A sale must have a matching customer and product, so each is joined once, either here or
        # by the caller.
        sales = self._lines().join(self._orders(join_keys, deferred_keys), "order_id")
        if "product_key" not in deferred_keys:
            sales = sales.join(self._dimension("product_key"), "product_key")
        return sales.selectExpr("*", *_CALENDAR_EXPRS)

    def _lines(self) -> DataFrame:
        lines = self.tables["order_details"].filter(IS_SALE).selectExpr(*_SALE_COLUMNS)
        return (
            lines.filter(self._product_keys.hold("product_key"))
            if self._product_keys
            else lines
        )

    def _orders(
        self, join_keys: Sequence[str], deferred_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join customers at the order level, since there are far fewer orders than order lines."""
        orders = self.tables["orders"].selectExpr(
            "order_id",
            "order_date AS full_date",
            *(f"customer_id AS {key}" for key in _BUYER_KEYS),
        )
        if {*join_keys, *deferred_keys}.isdisjoint(_BUYER_KEYS):
            join_condition = F.expr("customer_key = customer_id")
            return orders.join(self.tables["customers"], join_condition, "left_semi")
        for key in _BUYER_KEYS:
            if key in join_keys:
                orders = orders.join(self._dimension(key), key)
        return orders

    def _dimension(self, key: str) -> DataFrame:
        if key == "product_key":
            return self.tables["products"].selectExpr("product_id AS product_key", "*")
        attribute_exprs = _CUSTOMER_EXPRS if key == "customer_key" else _LOCATION_EXPRS
        customers = customer_members(self.tables["customers"])
        return customers.selectExpr(f"customer_id_source AS {key}", *attribute_exprs)


def _get_dimension_keys(attributes: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            _KEY_BY_ATTRIBUTE[name] for name in attributes if name in _KEY_BY_ATTRIBUTE
        )
    )


def _aggregate(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )

"""Schemas for the twelve tables and four feeds, shared by loaders, validators and writers.

Parquet does not enforce constraints, so keys, maximum lengths and validation rules are declared
here as metadata, and jobs validate them before publishing.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.errors import MissingColumnsError

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class Field:
    """A column definition: Spark type, maximum string length in code points, and SQL default."""

    name: str
    type: str
    required: bool = True
    width: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``foreign_keys`` maps a column to the table whose primary key it references. ``rules`` maps a
    rule name to a SQL predicate that matches invalid rows. ``unique`` lists the columns of a single
    unique constraint. ``partitions`` maps each partition column to its SQL expression.
    ``page_rows`` is the row limit of a Parquet page, the smallest unit a filtered read can skip.
    ``dense`` marks tables large enough to benefit from a more compact encoding.
    """

    name: str
    fields: tuple[Field, ...]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    bloom_filters: tuple[str, ...] = ()
    page_rows: int = 20_000
    dense: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the table's columns by name, using defaults for missing columns."""
        input_cols = set(df.columns)
        exprs = {f: f.name if f.name in input_cols else f.default for f in self.fields}
        if missing := [f.name for f, expr in exprs.items() if expr is None]:
            raise MissingColumnsError(f"rows for {self.name} lack {', '.join(missing)}")
        cast_exprs = (
            f"CAST({expr} AS {f.type}) AS {f.name}" for f, expr in exprs.items()
        )
        return df.selectExpr(*cast_exprs, *extra_cols)


@dataclass(frozen=True)
class Feed:
    """A table's raw text input, with all of its columns except a key generated during the load."""

    table: Table
    has_key: bool = True

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.table.fields if self.has_key else self.table.fields[1:]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def headers(self) -> dict[str, str]:
        """Map each column to its CSV header, e.g. ``customer_id`` to ``CustomerID``."""
        return {
            name: name.title().replace("_Id", "ID").replace("_", "")
            for name in self.columns
        }


def _text_field(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint"),
        _text_field("first_name", 100, required=True),
        _text_field("last_name", 100, required=True),
        _text_field("email", 150),
        _text_field("phone", 50),
        _text_field("city", 100),
        _text_field("country", 100),
    ),
    dense=True,
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", "bigint"),
        _text_field("product_name", 200, required=True),
        _text_field("category", 100),
        Field("price", MONEY),
        Field("stock", "int", required=False),
    ),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("order_date", "date"),
        _text_field("status", 50),
    ),
    foreign_keys={"customer_id": "customers"},
)

ORDER_DETAILS = Table(
    "order_details",
    (
        Field("order_detail_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("quantity", "int"),
        Field("total_price", MONEY),
    ),
    foreign_keys={"order_id": "orders", "product_id": "products"},
    rules={"quantity_not_positive": "quantity <= 0"},
    dense=True,
)

INVOICES = Table(
    "invoices",
    (
        Field("invoice_id", "bigint"),
        Field("order_id", "bigint"),
        Field("invoice_date", "date"),
        Field("total_amount", MONEY),
    ),
    foreign_keys={"order_id": "orders"},
    unique=("order_id",),
)

DATA_SOURCES = Table(
    "data_sources",
    (
        Field("source_id", "bigint"),
        _text_field("source_type", 50, required=True),
        _text_field("description", 150),
    ),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("day", "int"),
        Field("month", "int"),
        _text_field("month_name", 20, required=True),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("week_of_year", "int", required=False),
    ),
    unique=("full_date",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", "bigint"),
        Field("customer_id_source", "bigint"),
        _text_field("full_name", 220, required=True),
        _text_field("email", 150),
        _text_field("phone", 50),
        _text_field("city", 100),
        _text_field("region", 100),
        _text_field("country", 100),
        _text_field("customer_type", 50),
        Field("is_active", "boolean", default="true"),
    ),
    dense=True,
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", "bigint"),
        Field("product_id_source", "bigint"),
        _text_field("product_name", 200, required=True),
        _text_field("category", 100),
        Field("current_price", MONEY),
        Field("is_active", "boolean", default="true"),
    ),
    dense=True,
)

DIM_LOCATION = Table(
    "dim_location",
    (
        Field("location_key", "bigint"),
        _text_field("city", 100),
        _text_field("region", 100),
        _text_field("country", 100),
    ),
    unique=("city", "region", "country"),
)

DIM_SOURCE = Table(
    "dim_source", DATA_SOURCES.fields, foreign_keys={"source_id": "data_sources"}
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("fact_sales_key", "bigint"),
        Field("date_key", "int"),
        Field("customer_key", "bigint"),
        Field("product_key", "bigint"),
        Field("location_key", "bigint"),
        Field("source_id", "bigint"),
        Field("order_id_source", "bigint", required=False),
        Field("invoice_id_source", "bigint", required=False),
        Field("quantity", "int"),
        Field("unit_price", MONEY),
        Field("sales_amount", MONEY),
        Field("transaction_count", "int", default="1"),
    ),
    foreign_keys={
        "date_key": "dim_date",
        "customer_key": "dim_customer",
        "product_key": "dim_product",
        "location_key": "dim_location",
        "source_id": "dim_source",
    },
    rules={
        "quantity_not_positive": "quantity <= 0",
        "unit_price_negative": "unit_price < 0",
        "amount_negative": "sales_amount < 0",
    },
    partitions={"source_id": "source_id", "year": "CAST(date_key DIV 10000 AS int)"},
    bloom_filters=("product_key", "customer_key"),
    page_rows=500,
    dense=True,
)

OPERATIONAL_TABLES = {
    table.name: table
    for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS, INVOICES, DATA_SOURCES)
}
WAREHOUSE_TABLES = {
    table.name: table
    for table in (
        DIM_DATE,
        DIM_CUSTOMER,
        DIM_PRODUCT,
        DIM_LOCATION,
        DIM_SOURCE,
        FACT_SALES,
    )
}
TABLES = OPERATIONAL_TABLES | WAREHOUSE_TABLES

# The four feeds in dependency order, parent tables first.
FEEDS = {
    feed.name: feed
    for feed in (
        Feed(CUSTOMERS),
        Feed(PRODUCTS),
        Feed(ORDERS),
        Feed(ORDER_DETAILS, has_key=False),
    )
}

"""Sales fact table: one row per order line that qualifies as a sale, optimized for data skipping.

The storage layout supports each filter column without indexes:

    source               partition directory
    date                 partition directory per year; the month is also part of the Z-order
    product, customer    Z-ordered within each year, with small pages and bloom filters

Z-ordering interleaves the key bits, so each page or file covers a narrow range of every key and
readers can skip it using min/max statistics. The Z-order value is computed directly from the keys,
so clustering needs a single shuffle and no sampling.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.operators.frames import Frames, with_stage_boundary
from tillhouse.operators.numbering import with_consecutive_keys, with_distinct_keys
from tillhouse.schema import FACT_SALES, MONEY
from tillhouse.sources.store import Snapshot

# Optional table that maps each order to its source when a store has multiple sources.
ORDER_SOURCES = "order_sources"

# Excludes refunds and zero-quantity lines. Order status is ignored.
IS_SALE = "quantity > 0 AND total_price >= 0"

# The actual selling price per unit, not the list price.
UNIT_PRICE = f"CAST(try_divide(total_price, quantity) AS {MONEY})"

_LOCATION_EXPRS = ("coalesce(city, '') AS city", "coalesce(country, '') AS country")

# Customer and product each contribute four 5-bit digits to the Z-order. The month's four bits sit
# below their most significant digits, so it enables file skipping once a year has thousands of files.
_KEY_BITS, _DIGIT_BITS = 20, 5
_DIGIT_PLACES, _MONTH_PLACE = (0, 10, 20, 34), 30
# Maps each 5-bit digit to its value with a zero inserted between adjacent bits.
_BIT_INTERLEAVE_LOOKUP = (
    f"array({', '.join(f'{int(f"{digit:b}", 4)}L' for digit in range(32))})"
)

# Target rows per cell: the sales for one year and customer range that are shuffled together.
_ROWS_PER_CELL = 250_000

# Columns included in the shuffle. Correlated columns are adjacent to improve compression.
_ORDER_COLUMNS = (
    "source_id",
    "location_key",
    "customer_key",
    "date_key",
    "order_id",
    "invoice_id",
)
_LINE_COLUMNS = ("order_detail_id", "product_key", "total_price", "quantity")

# The sort order must start with the partition expressions, or the writer adds another sort.
_FILE_SORT_COLUMNS = (*FACT_SALES.partitions.values(), "z_order", "order_detail_id")


def rebuild_fact(tables: Frames, source_type: str = "CSV") -> DataFrame:
    """Rebuild the full fact table from the operational tables and up-to-date dimensions.

    Each sale uses its order's source from ``order_sources`` when available, and otherwise falls
    back to the lowest source ID of the given type.
    """
    sales = _cluster_sales(tables, tables["order_details"], source_type)
    return with_distinct_keys(
        sales, FACT_SALES.key, list(map(F.expr, _FILE_SORT_COLUMNS))
    )


def build_incremental_fact_rows(
    tables: Frames, new_lines: DataFrame, max_key: int, source_type: str = "CSV"
) -> DataFrame:
    """Build fact rows for new order lines, with consecutive surrogate keys after ``max_key``."""
    sales = _cluster_sales(tables, new_lines, source_type)
    keyed_sales = with_consecutive_keys(sales, FACT_SALES.key, after=max_key)
    return keyed_sales.sortWithinPartitions(*map(F.expr, _FILE_SORT_COLUMNS))


def read_fact(
    snapshot: Snapshot,
    *,
    date_keys: tuple[int, int] | None = None,
    product_key: int | None = None,
    customer_key: int | None = None,
    source_id: int | None = None,
) -> DataFrame:
    """Read the sales matching all given filters, using partition pruning and data skipping.

    ``date_keys`` is an inclusive (start, end) range in yyyyMMdd format.
    """
    fact = snapshot.with_partition_columns(FACT_SALES.name)
    if date_keys:
        years = [key // 10000 for key in date_keys]
        fact = fact.filter(
            F.col("year").between(*years) & F.col("date_key").between(*date_keys)
        )
    filters = {
        "product_key": product_key,
        "customer_key": customer_key,
        "source_id": source_id,
    }
    for column, value in filters.items():
        if value is not None:
            fact = fact.filter(F.col(column) == value)
    return fact.selectExpr(*FACT_SALES.columns)


def denormalize_sales(tables: Frames) -> DataFrame:
    """Replace surrogate keys with natural keys and names for manual inspection of a load."""
    return (
        tables["fact_sales"]
        .join(tables["dim_source"], "source_id")
        .join(tables["dim_date"], "date_key")
        .join(tables["dim_product"], "product_key")
        .join(tables["dim_customer"].drop("city", "region", "country"), "customer_key")
        .join(tables["dim_location"], "location_key")
        .selectExpr(
            "order_id_source AS order_id",
            "invoice_id_source AS invoice_id",
            "full_date",
            "customer_id_source AS customer_id",
            "full_name",
            "city",
            "country",
            "product_id_source AS product_id",
            "product_name",
            "source_type",
            "quantity",
            "unit_price",
            "sales_amount",
        )
    )


def _resolve_sales_keys(
    tables: Frames, lines: DataFrame, source_type: str
) -> DataFrame:
    """Look up the dimension keys for each sale, dropping sales that have no source.

    Order-level keys are resolved once per order, so the order lines, by far the largest table, go
    through only two joins.
    """
    sources = tables["dim_source"].filter(F.col("source_type") == source_type)
    products = (
        tables["dim_product"]
        .selectExpr("product_id_source AS product_id", "product_key")
        .join(tables["products"], "product_id", "left_semi")
    )
    return (
        lines.filter(IS_SALE)
        .join(with_stage_boundary(products), "product_id")
        .join(_resolve_order_keys(tables).select(*_ORDER_COLUMNS), "order_id")
        .withColumn(
            "source_id",
            F.coalesce("source_id", sources.agg(F.min("source_id")).scalar()),
        )
        .filter("source_id IS NOT NULL")
        .select(*_ORDER_COLUMNS, *_LINE_COLUMNS)
        .withColumnsRenamed(
            {"order_id": "order_id_source", "invoice_id": "invoice_id_source"}
        )
    )


def _resolve_order_keys(tables: Frames) -> DataFrame:
    """Look up each order's source, invoice, date, customer and current customer location keys."""
    locations = tables["dim_location"].filter("coalesce(region, '') = ''")
    customer_keys = tables["dim_customer"].selectExpr(
        "customer_id_source AS customer_id", "customer_key"
    )
    customer_lookup = (
        tables["customers"]
        .selectExpr("customer_id", *_LOCATION_EXPRS)
        .join(customer_keys, "customer_id")
        .join(
            locations.selectExpr("location_key", *_LOCATION_EXPRS), ["city", "country"]
        )
    )
    if ORDER_SOURCES in tables:
        orders = tables["orders"].join(tables[ORDER_SOURCES], "order_id", "left")
    else:
        orders = tables["orders"].selectExpr("*", "bigint(NULL) AS source_id")
    return (
        orders.join(tables["invoices"], "order_id", "left")
        .withColumn("date_key", date_key("order_date"))
        .join(tables["dim_date"], "date_key", "left_semi")
        .join(with_stage_boundary(customer_lookup), "customer_id")
    )


def _cluster_sales(tables: Frames, lines: DataFrame, source_type: str) -> DataFrame:
    """Build sales rows, repartition them by source, year and customer range, and add ``z_order``.

    This keeps an order's lines adjacent in the shuffle, so their shared values compress well. The
    Z-order value compresses poorly, so it is computed after the shuffle.
    """
    key_bounds = (
        tables[f"dim_{name}"]
        .selectExpr(f"struct(min({name}_key), max({name}_key))")
        .scalar()
        for name in ("product", "customer")
    )
    line_count, product_bounds, customer_bounds = (
        lines.selectExpr("count(*)").select("*", *key_bounds).first()
    )
    scaled_keys = {
        "product_place": F.expr(_build_key_scaling_sql("product_key", *product_bounds)),
        "customer_place": F.expr(
            _build_key_scaling_sql("customer_key", *customer_bounds)
        ),
    }
    digit_exprs = (
        f"({_BIT_INTERLEAVE_LOOKUP}[shiftright({key}, {_DIGIT_BITS * digit_idx}) & 31] << {offset + key_idx})"
        for key_idx, key in enumerate(scaled_keys)
        for digit_idx, offset in enumerate(_DIGIT_PLACES)
    )
    z_order = " | ".join(
        [f"((date_key DIV 100 % 100) << {_MONTH_PLACE})", *digit_exprs]
    )
    # Cap the cell count: with narrower customer ranges, each page would span too many products.
    max_cells = isqrt(line_count // FACT_SALES.page_rows) // 2
    cell_bits = min(line_count // _ROWS_PER_CELL, max_cells).bit_length()
    customer_range = f"{_build_key_scaling_sql('customer_key', *customer_bounds)} >> {_KEY_BITS - cell_bits}"
    cell_expr = f"xxhash64(source_id, date_key DIV 10000, bigint({customer_range}))"
    return (
        _resolve_sales_keys(tables, lines, source_type)
        .selectExpr(f"{cell_expr} AS cell", "*")
        # Rebalancing handles skew by splitting a high-volume customer's cell across tasks.
        .hint("rebalance", "cell")
        .withColumns(scaled_keys)
        .withColumn("z_order", F.expr(z_order))
        .drop(*scaled_keys)
        .selectExpr("*", f"{UNIT_PRICE} AS unit_price", "total_price AS sales_amount")
    )


def _build_key_scaling_sql(key: str, min_key: int | None, max_key: int | None) -> str:
    """Build SQL that linearly scales keys in [min_key, max_key] to ``_KEY_BITS``-bit integers."""
    min_key, max_key = min_key or 0, max_key or 0
    scale = (2**_KEY_BITS - 1) / (float(max_key) - float(min_key) + 1)
    return f"int((double({key}) - {min_key}D) * {scale}D)"

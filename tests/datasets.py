"""Test dataset builders. All added rows, names and contact details are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGE_ID = 2**53 + 1

_EARLY = datetime(2025, 1, 1)
_LATE = datetime(2025, 6, 1)
_EDGE_CASE_DATE = date(2026, 3, 1)

# Edge cases missing from the sample data: orphan rows, duplicate source IDs, ties, rounding
# midpoints and extreme values.
_EDGE_CASE_ROWS = {
    "csv_files": [
        (
            "deep/er/customers.csv",
            "Note,CustomerID,FirstName,LastName,Email,Phone,City,Country",
        ),
        ("deep/notes.csv", 'a,b\n1,"never closed\n2,3\n'),
        ("deep/Orders.csv", "\n\n"),
    ],
    "db_customers": [
        (LARGE_ID, "Ana", "Ruiz", "ANA@example.com", "", "SinCiudad", "SinPais"),
        (LARGE_ID + 1, "Ana", "Ruiz", "ana@example.com", "555", "", ""),
        (-5, "Ana Ruiz", "", "555", None, None, None),
        (0, "\U0001f600", "\N{FULLWIDTH TILDE}", "É@example.com", "555", "Lima ", None),
        (900001, "Bo", "Chen", "é@example.com", None, "Twice", "Peru"),
    ],
    "db_products": [
        (LARGE_ID, "Statement ", "", Decimal("0.00"), -3),
        (-1, "Statement", None, Decimal("-1.00"), None),
        (900001, "Never sold", "Unsold", Decimal("1.00"), 7),
    ],
    "db_orders": [
        (LARGE_ID, LARGE_ID, _EDGE_CASE_DATE, None),
        (LARGE_ID + 1, LARGE_ID + 1, _EDGE_CASE_DATE, "Cancelled"),
        (-7, -5, date(2016, 2, 29), ""),
        (0, 0, date(1500, 1, 1), None),
        (900001, 900001, _EDGE_CASE_DATE, None),
        (900002, 424242, _EDGE_CASE_DATE, None),
        (900003, 900001, date(2026, 12, 31), None),
    ],
    "db_order_details": [
        (LARGE_ID, LARGE_ID, LARGE_ID, 2, Decimal("0.05")),
        (-1, LARGE_ID + 1, -1, 2**31 - 1, Decimal("1234567890123456.78")),
        (1, -7, -1, 3, Decimal("900.01")),
        (2, 0, LARGE_ID, 1, Decimal("0.00")),
        (3, 900001, -1, 0, Decimal("4.00")),
        (4, 900001, -1, -2, Decimal("-4.00")),
        (5, 900001, -1, 8, Decimal("0.04")),
        (6, 900002, -1, 1, Decimal("5.00")),
        (7, LARGE_ID, 424242, 1, Decimal("6.00")),
        (8, 424242, -1, 1, Decimal("7.00")),
        (9, LARGE_ID, LARGE_ID, 1, Decimal("987654321098765.43")),
    ],
    "dw_dim_customer": [
        (-3, 900001, "Old Name", None, None, None, "North", None, "Gold", False),
        (
            LARGE_ID,
            900001,
            "Bo Chen",
            "é@example.com",
            "",
            "Twice",
            None,
            "Peru",
            "General",
            True,
        ),
        (0, 800001, "Stored Twice", None, None, None, None, None, None, False),
        (-1, 800001, "Stored Twice", None, None, None, None, None, None, True),
    ],
    "dw_dim_product": [
        (-3, -1, "Statement", "", Decimal("-1.00"), True),
        (-4, -1, "Statement", None, Decimal("-1.00"), True),
    ],
    "dw_dim_location": [
        (-1, "Twice", None, "Peru"),
        (-2, "Twice", "", "Peru"),
        (-3, "Lima ", "Coast", None),
    ],
    "feed_customers": [
        ("800001", "Ana", "Ruiz", "a@example.com", None, " NA", "NA", _LATE),
        ("+800001.00", "Ana", "Ruiz", None, None, "Lima", " nan ", _LATE),
        ("800001", "Aaa", "Older", None, None, None, None, _EARLY),
        ("800002", "\U0001f600" * 100, "Fits", None, None, None, None, _EARLY),
        ("800003", "\U0001f600" * 101, "Wide", None, None, None, None, _EARLY),
        ("800003", "Shares", "Id", None, None, None, None, _EARLY),
        ("9223372036854775807", "Top", "Id", None, None, None, None, _EARLY),
        ("9223372036854775808", "Beyond", "Id", None, None, None, None, _EARLY),
    ],
    "feed_products": [
        ("800001", "Clip", None, "2.675", "2147483647", _EARLY),
        ("800002", "Clip", None, ".5e1", "2147483648", _EARLY),
        ("800003", "Clip", None, "1e16", "1", _EARLY),
    ],
    "feed_orders": [
        ("800001", "800002", "FEBRUARY 29, 2024", None, _EARLY),
        ("800002", "9223372036854775807", "1500-1-1T0:0:0", "x" * 50, _EARLY),
        ("800003", "800003", "2025-01-05", None, _EARLY),
        ("800004", "800002", "Sunday 5th January 2025", None, _EARLY),
        ("x", "800002", "2025-01-05", None, _EARLY),
    ],
    "manual_orders": [
        ("800001", "800002", "Jan 5th, 2026", None, _LATE),
        ("800005", "800002", "5 January 2026", "NA", _LATE),
        ("800006", "800002", "32 January 2026", None, _LATE),
    ],
    "feed_order_details": [
        *[("800001", "800001", "2", "0.05", None, _EARLY)] * 50,
        *[("800001", "800001", "2", "0.05", f"copy {n}", _LATE) for n in range(50)],
        ("800002", "800001", "1.", "-0.005", None, _EARLY),
        ("800003", "800001", "1", "1", None, _EARLY),
        ("900002", "-1", "1", "3", None, _EARLY),
        ("900003", "-1", "1", "-3", None, _EARLY),
        ("x", "y", "-1", "-1", None, _EARLY),
    ],
}

TABLE_NAMES = tuple(_EDGE_CASE_ROWS)


def write_edge_case_dataset(sample_dir: Path, output_dir: Path) -> str:
    """Copy a sample dataset, appending the edge-case rows to each table."""
    for name, rows in _EDGE_CASE_ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        extra_rows = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_dataset(sample_dir: Path, output_dir: Path) -> str:
    """Write empty tables with the same schemas as a sample dataset."""
    for name in TABLE_NAMES:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)

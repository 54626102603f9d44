"""Test SCD Type 2 customer history and sales attribution on synthetic, hand-computed examples."""

from datetime import date, datetime

from tests.support import assert_same_rows
from tillhouse.operators.frames import create_local_df
from tillhouse.plans.history import sales_by_customer_version, write_customer_history
from tillhouse.schema import TABLES
from tillhouse.streaming.landing import INPUT_SCHEMAS

MIDNIGHT = datetime(2026, 1, 2)
NOON = datetime(2026, 1, 4, 12)


def test_sale_is_attributed_to_version_valid_at_start_of_day(spark, store):
    tables = {
        "customers": [(1, "Ana", "Ruiz", "", None, "Lima", None)],
        "products": [(1, "Clip", None, 1, 1)],
        "orders": [(day, 1, date(2026, 1, day), None) for day in (1, 2, 4, 5)],
        "order_details": [(day, day, 1, 1, 10**day) for day in (1, 2, 4, 5)],
    }
    draft = store.draft()
    for name, rows in tables.items():
        draft.replace(name, create_local_df(spark, rows, TABLES[name].ddl))
    draft.publish()
    updates = [
        ("1", "Lima", datetime(2025, 1, 1)),
        ("01", "Ica", MIDNIGHT),
        ("1", "Puno", MIDNIGHT),
        ("1", "Ica ", datetime(2026, 1, 3)),
        ("1", "Lima", NOON),
        ("2", None, NOON),
    ]
    feed_rows = [
        (key, "Ana", "Ruiz", None, None, city, None, received_at)
        for key, city, received_at in updates
    ]

    snapshot = write_customer_history(
        create_local_df(spark, feed_rows, INPUT_SCHEMAS["customers"]), store
    )
    unchanged_columns = ("first_name", "last_name", "email", "phone", "country")
    assert_same_rows(
        sales_by_customer_version(snapshot).drop(*unchanged_columns),
        [
            (1, 1, None, MIDNIGHT, "Lima", 1, 10),
            (1, 2, MIDNIGHT, NOON, "Ica", 2, 10_100),
            (1, 3, NOON, None, "Lima", 1, 100_000),
            (2, 1, NOON, None, None, 0, 0),
        ],
    )

"""Test JDBC appends and reads using the database embedded in the Spark session's process."""

from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows
from tillhouse.errors import MissingColumnsError, TillhouseError
from tillhouse.operators.frames import create_local_df
from tillhouse.plans.transfer import copy_from_database, copy_to_database
from tillhouse.schema import ORDER_DETAILS, PRODUCTS
from tillhouse.session import scoped_settings
from tillhouse.sources.database import SETTINGS_PREFIX, Database

LINES = [(n * 2**58, n, 1, 1, Decimal("-9999999999999999.99")) for n in range(-20, 20)]


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def lines(spark):
    return create_local_df(spark, LINES, ORDER_DETAILS.ddl)


def test_rows_are_appended_by_column_name_and_read_in_parallel(database, lines):
    database.create("reordered", ORDER_DETAILS)
    assert database.append("reordered", lines.select(lines.columns[::-1])) == len(LINES)
    actual_df = database.read("reordered", ORDER_DETAILS.key)
    assert_same_rows(actual_df, LINES)
    assert (
        actual_df.selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )


def test_unicode_and_nulls_round_trip(spark, database):
    products = [(1, "Décor \U0001f600", None, Decimal("0.01"), None)]
    database.create("products", PRODUCTS)
    database.append("products", create_local_df(spark, products, PRODUCTS.ddl))
    assert_same_rows(database.read("products", PRODUCTS.key), products)


def test_repeated_task_commit_does_not_duplicate_rows(database, lines, monkeypatch):
    database.create("repeated", ORDER_DETAILS)
    original_write = Database._write

    def write_with_duplicates(self, name, df, mode):
        original_write(self, name, df.union(df.filter("order_id < 0")), mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    database.append("repeated", lines)
    assert_same_rows(database.read("repeated", ORDER_DETAILS.key), LINES)


def test_append_is_atomic_on_partial_write(database, lines, monkeypatch):
    database.create("short", ORDER_DETAILS)
    original_write = Database._write

    def write_subset(self, name, df, mode):
        original_write(self, name, df.filter("order_id < 0"), mode)

    monkeypatch.setattr(Database, "_write", write_subset)
    with pytest.raises(TillhouseError, match="none was added"):
        database.append("short", lines)
    assert database.read("short", ORDER_DETAILS.key).isEmpty()


def test_append_is_atomic_on_constraint_violation(database, lines):
    database.create("guarded", ORDER_DETAILS)
    database._execute('ALTER TABLE guarded ADD CHECK ("order_id" < 19)')
    with pytest.raises(Py4JJavaError):
        database.append("guarded", lines)
    assert database.read("guarded", ORDER_DETAILS.key).isEmpty()


def test_tables_round_trip_between_database_and_store(database, store):
    database._execute(
        "CREATE TABLE Sold (Status VARCHAR(9), OrderDate DATE, OrderID INT)"
    )
    with pytest.raises(MissingColumnsError, match="customer_id"):
        copy_from_database(database, store, {"orders": "Sold"})
    database._execute("ALTER TABLE Sold ADD CustomerID SMALLINT")
    database._execute("INSERT INTO Sold VALUES (NULL, '2026-01-10', 7, 1)")
    database._execute("INSERT INTO Sold VALUES ('', '2026-02-01', 9, 2)")
    expected = [(7, 1, date(2026, 1, 10), None), (9, 2, date(2026, 2, 1), "")]

    assert copy_from_database(database, store, {"orders": "Sold"}) == {"orders": 2}
    assert_same_rows(store.snapshot()["orders"], expected)
    assert copy_to_database(store, database, ["orders"]) == {"orders": 2}
    assert_same_rows(database.read("orders", "order_id"), expected)


def test_connection_settings_are_read_from_session_config(spark):
    # The URL and password are dummy test values.
    settings = {
        f"{SETTINGS_PREFIX}url": "jdbc:none:shop",
        f"{SETTINGS_PREFIX}password": "made-up",
    }
    assert Database.from_settings(spark) is None
    with scoped_settings(spark, settings):
        configured_db = Database.from_settings(spark)
    assert (configured_db.url, configured_db.options) == (
        "jdbc:none:shop",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(configured_db)

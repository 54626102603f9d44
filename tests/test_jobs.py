"""Test the batch jobs on a small synthetic retail dataset with hand-computed expected results."""

import json
import shutil
from datetime import date

import pytest

from tests.support import write_files
from tillhouse import cli
from tillhouse.errors import MissingTablesError
from tillhouse.plans import refresh
from tillhouse.schema import TABLES
from tillhouse.warehouse.fact import denormalize_sales

EXPORT = {
    "customers.csv": """CustomerID,FirstName,LastName,Email,Phone,City,Country
1, Ana ,Ruiz,ana@example.com,555-0101,Lima,Peru
1,Ana,Ruiz,ana@example.com,555-0101,Lima,Peru
2,Ana,Ruiz,ana2@example.com,555-0102,Cusco,Peru
3,Bo,Chen,,,,NA
4,,Diaz,diaz@example.com,555-0104,Quito,Ecuador
5,Eli,Stone,eli@example.com,555-0105,Quito,Ecuador
""",
    "products.csv": """ProductID,ProductName,Category,Price,Stock
101,Mouse,Electronics,$15.99,200
102,Laptop,Electronics,"$1,200.00",5
103,Mouse,Toys,4.00,
104,Clip,,0.03,900
105,Broken,Toys,free,1
""",
    "orders.csv": """OrderID,CustomerID,OrderDate,Status
1001,1,2025-12-29,Shipped
1002,2,03/04/2026,Cancelled
1003,3,04/13/2026,Shipped
1004,1,2026/02/07,
1005,2,07-02-2026,Pending
1006,5,2027-01-01 09:30:00,Pending
1007,1,31/02/2026,Shipped
""",
    "order_details.csv": """OrderID,ProductID,Quantity,TotalPrice
1001,101,2,31.98
1001,101,2,31.98
1001,101,2,$31.98
1002,102,1,"$1,200.00"
1003,104,2,0.05
1003,103,1,-4.00
1004,103,3,10.00
1005,101,1,0
1005,102,,50.00
1005,103,1,(4.00)
""",
}

INVALID_ROWS = {
    "customers.csv": f"5,Eli,Stone,other@example.com\n6,{'x' * 101},Wide\n",
    "orders.csv": "1008,4,2026-01-01\n",
    "order_details.csv": "1007,101,1,1\n1001,105,1,1\n1001,101,0,1\n1001,101,two,1\n",
}
INVALID_EXPORT = {
    name: text + INVALID_ROWS.get(name, "") for name, text in EXPORT.items()
}

ROW_COUNTS = dict(zip(TABLES, (4, 4, 6, 7, 5, 3, 5, 4, 4, 4, 3, 6)))


def collect_as_strings(df):
    return [" ".join(map(str, row)) for row in df.collect()]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("export"), EXPORT)


def test_load_supports_opt_in_free_form_dates_and_custom_null_markers(
    spark, store, tmp_path
):
    extra_rows = {
        "orders.csv": "1009,3,5 January 2026,it's\\\n",
        "order_details.csv": "1009,104,1,7\n",
    }
    export_dir = write_files(
        tmp_path / "own",
        {name: text + extra_rows.get(name, "") for name, text in EXPORT.items()},
    )
    command = ["reload", "--export", export_dir, "--store", store.location]
    assert cli.main(command, spark) == 1
    assert (
        cli.main([*command, "--free-form-dates", "--missing-words", "it's\\"], spark)
        == 0
    )
    sale = denormalize_sales(store.snapshot()).filter("order_id = 1009")
    assert collect_as_strings(sale["full_date", "country", "sales_amount"]) == [
        "2026-01-05 NA 7.00"
    ]
    assert store.snapshot()["orders"].filter("order_id = 1009").first().status is None


def test_cli_consolidate_release_and_customer_history_commands(
    spark, store, empty_dir, tmp_path, capsys
):
    def run_cli(*args):
        assert cli.main([*args, "--store", store.location], spark) == 0
        return json.loads(capsys.readouterr().out)

    invalid_dir = write_files(tmp_path / "faulty", INVALID_EXPORT)
    outcome_counts = run_cli(
        "consolidate",
        "--export",
        invalid_dir,
        "--delivery",
        empty_dir,
        "--database",
        empty_dir,
    )
    assert outcome_counts["CSV"]["orders"] == {
        "loaded": 5,
        "rejected": 2,
        "superseded": 0,
    }
    corrected_dir = write_files(
        tmp_path / "mended", {"customers.csv": EXPORT["customers.csv"]}
    )
    assert list(run_cli("release", "--export", corrected_dir).values()) == [1, 0, 1, 0]
    assert list(run_cli("customer-history", "--delivery", empty_dir).values()) == [4, 6]


def test_refresh_requires_warehouse_tables(store):
    with pytest.raises(MissingTablesError, match="fact_sales"):
        refresh.refresh_warehouse(store)


def test_cli_runs_full_store_lifecycle(spark, export, store, tmp_path, capsys):
    def run_cli(*args, status=0):
        assert cli.main([*args, "--store", store.location], spark) == status
        return "".join(capsys.readouterr())

    assert "has no table" in run_cli("refresh-warehouse", status=1)
    assert json.loads(run_cli("create"))["created"] == list(TABLES)
    assert (
        json.loads(run_cli("append", "--export", export, "--run-id", "a"))["rejected"][
            "orders"
        ]
        == 0
    )
    assert "already been applied" in run_cli(
        "append", "--export", export, "--run-id", "a", status=1
    )
    assert store.snapshot().row_counts(TABLES) == ROW_COUNTS
    rerun_result = json.loads(run_cli("append", "--export", export))
    assert rerun_result["rejected"] == {
        "customers": 4,
        "products": 4,
        "orders": 6,
        "order_details": 0,
    }
    assert json.loads(run_cli("refresh-warehouse")) == {"fact_sales": 12}
    assert "constraints_checked" in run_cli("verify")
    assert "2548.02" in run_cli("report", "--name", "total_sales")
    assert "Cusco" in run_cli("sql", "--query", "SELECT * FROM customers")
    invalid_dir = write_files(tmp_path / "faulty", INVALID_EXPORT)
    assert "load refused" in run_cli("reload", "--export", invalid_dir, status=1)

"""Test streaming jobs with failures, restarts and late-arriving data. All rows are synthetic."""

import os
import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    count_input_rows,
)
from tillhouse import cli
from tillhouse.operators.frames import create_local_df
from tillhouse.schema import FEEDS, ORDER_DETAILS, TABLES
from tillhouse.sources.store import Draft
from tillhouse.streaming import feeds, sales
from tillhouse.streaming.batches import StreamOptions, read_file_stream, publish_batches
from tillhouse.streaming.landing import INPUT_SCHEMAS, JOBS, start_table_stream
from tillhouse.streaming.replay import replay_as_stream
from tillhouse.streaming.sql import STREAM_LINES_MEET_ORDERS

OPTIONS = StreamOptions(state_partitions=2)
JANUARY, JUNE = date(2026, 1, 5), date(2026, 6, 1)


class LandingZone:
    """A streaming source directory that tests write to one Parquet file at a time."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def land(self, *rows):
        df = create_local_df(self.spark, rows, self.schema)
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return read_file_stream(self.spark, self.folder, self.schema, files_per_batch=1)


def build_string_schema(feed, *extra_fields):
    return ", ".join(
        [*(f"{name} string" for name in FEEDS[feed].columns), *extra_fields]
    )


@pytest.fixture(params=["before publishing", "after publishing"])
def run_with_crash(request, monkeypatch):
    """Return a runner that crashes a job's next micro-batch, then reruns the job to completion."""
    original_publish = Draft.publish

    def crash(draft):
        if request.param == "after publishing":
            original_publish(draft)
        raise InterruptedError

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Draft, "publish", crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def shop(spark, store):
    tables = {
        "customers": [(1, "Ana", "Ruiz", None, None, None, None)],
        "products": [(1, "Clip", None, Decimal(1), None)],
        "orders": [(10, 1, JANUARY, None), (20, 1, JUNE, None)],
    }
    draft = store.draft()
    for name, rows in tables.items():
        draft.replace(name, create_local_df(spark, rows, TABLES[name].ddl))
    draft.publish()
    return store


def test_lines_are_deduplicated_across_batches(spark, store, tmp_path, run_with_crash):
    lines = LandingZone(
        spark, tmp_path / "lines", build_string_schema("order_details", "remark string")
    )

    def start_query():
        return feeds.load_lines(lines.stream(), store, OPTIONS)

    lines.land(("1", "1", "1", "5", None), ("1", "1", "1", "5", "NA"))
    start_query().awaitTermination()
    lines.land(
        (" 1", "1", "1", "5", ""),
        ("1", "1", "1", "$5", None),
        ("2", "1", "1", "x", None),
    )
    lines.land(("1", "1", "1", "$5", None), ("3", "x", "1", "5", None))
    run_with_crash(start_query)
    expected = [(1, 1, 1, 5), (1, 1, 1, 5), (3, None, 1, 5)]
    assert_same_rows(store.snapshot()[feeds.LOADED_LINES], expected)


def test_duplicates_are_dropped_before_rocksdb_state_update(spark, store, tmp_path):
    lines = LandingZone(spark, tmp_path / "lines", build_string_schema("order_details"))
    lines.land(*[("1", "1", "1", "5")] * 1000)
    query = feeds.load_lines(lines.stream(), store, OPTIONS)
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.numShufflePartitions) == (1, 2)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_join_matches_late_orders_and_lines(
    spark, store, tmp_path, run_with_crash
):
    lines = LandingZone(spark, tmp_path / "lines", build_string_schema("order_details"))
    orders = LandingZone(spark, tmp_path / "orders", build_string_schema("orders"))

    def start_query():
        return feeds.match_lines_with_orders(
            lines.stream(), orders.stream(), store, OPTIONS
        )

    def read_join_result():
        joined_df = feeds.lines_with_orders(store.snapshot())
        return joined_df.select("order_id", "customer_id", "matched")

    lines.land(("1", "1", "1", "5"), ("2", "1", "1", "5"), ("x", "1", "1", "5"))
    orders.land(("1", "7", "2026-01-05", None), ("3", "9", "2026-01-05", None))
    start_query().awaitTermination()
    assert_same_rows(
        read_join_result(), [(1, 7, True), (2, None, False), (None, None, False)]
    )

    lines.land(("3", "1", "1", "5"))
    orders.land(*((order_id, "8", "2026-01-05", None) for order_id in ("1", "2", "x")))
    run_with_crash(start_query)
    matched = [(1, 7, True), (1, 8, True), (2, 8, True), (3, 9, True)]
    assert_same_rows(read_join_result(), [*matched, (None, None, False)])


def test_late_stale_customer_row_does_not_overwrite_newer_row(
    spark, store, tmp_path, run_with_crash
):
    schema = build_string_schema("customers", "received_at timestamp_ntz")
    customers = LandingZone(spark, tmp_path / "customers", schema)

    def make_row(customer_id, email, day):
        return (
            customer_id,
            "Ana",
            "Ruiz",
            email,
            None,
            None,
            None,
            datetime(2026, 1, day),
        )

    def start_query():
        return feeds.upsert_customers(customers.stream(), store)

    def read_customers_by_id():
        return {
            row.customer_id_source: row
            for row in store.snapshot()["dim_customer"].collect()
        }

    customers.land(
        make_row("5", "new@example.com", 9), make_row("6", "old@example.com", 1)
    )
    start_query().awaitTermination()
    before = read_customers_by_id()
    customers.land(
        make_row("05", "a@example.com", 1),
        make_row("6", None, 2),
        make_row("1", None, 1),
    )
    run_with_crash(start_query)
    after = read_customers_by_id()
    emails = {customer_id: row.email for customer_id, row in after.items()}
    assert emails == {1: None, 5: "new@example.com", 6: None}
    for customer_id, row in before.items():
        assert (
            after[customer_id].customer_key == row.customer_key < after[1].customer_key
        )


def test_invoices_update_incrementally_with_stable_ids(
    spark, shop, tmp_path, run_with_crash
):
    lines = LandingZone(spark, tmp_path / "lines", ORDER_DETAILS.ddl)
    lines.land((1, 20, 1, 1, Decimal(5)))
    sales.maintain_invoices(lines.stream(), shop).awaitTermination()
    (original,) = shop.snapshot()["invoices"].collect()

    lines.land(
        (2, 20, 1, 1, Decimal(-7)), (3, 10, 1, 1, Decimal(1)), (4, 99, 1, 1, Decimal(1))
    )
    run_with_crash(lambda: sales.maintain_invoices(lines.stream(), shop))
    updated, inserted = collect_tuples(
        shop.snapshot()["invoices"].orderBy("invoice_id")
    )
    assert updated == (original.invoice_id, 20, JUNE, -2)
    assert inserted[0] > updated[0]
    assert inserted[1:] == (10, JANUARY, 1)


def test_late_line_updates_daily_sales(spark, shop, tmp_path, run_with_crash):
    lines = LandingZone(spark, tmp_path / "lines", ORDER_DETAILS.ddl)
    lines.land((1, 10, 1, 1, Decimal(5)), (2, 20, 1, 1, Decimal(2)))
    sales.maintain_daily_sales(lines.stream(), shop).awaitTermination()
    assert_same_rows(
        shop.snapshot()[sales.DAILY_SALES], [(JANUARY, 1, 5), (JUNE, 1, 2)]
    )

    lines.land((3, 10, 1, 1, Decimal(4)), (4, 10, 1, 1, Decimal(-4)))
    run_with_crash(lambda: sales.maintain_daily_sales(lines.stream(), shop))
    assert_same_rows(
        shop.snapshot()[sales.DAILY_SALES], [(JANUARY, 2, 9), (JUNE, 1, 2)]
    )


@pytest.mark.parametrize("job", ["matched_lines", "dim_customer", "invoices"])
def test_batch_with_one_old_id_does_not_scan_full_history(spark, store, tmp_path, job):
    inputs = {
        "orders": "id AS order_id, '1' AS customer_id, '2026-01-05' AS order_date, '' AS status",
        "order_details": "id AS order_id, batch AS product_id, '1' AS quantity, '5' AS total_price",
        "customers": """id AS customer_id, 'A' AS first_name, batch AS last_name, '' AS email,
                        '' AS phone, '' AS city, '' AS country""",
        "typed_lines": """1L AS order_detail_id, bigint(id) AS order_id, 1L AS product_id,
                          1 AS quantity, CAST(5 AS decimal(18,2)) AS total_price""",
    }
    draft = store.draft()
    draft.replace(
        "orders", spark.sql(f"SELECT {inputs['orders']} FROM range(0, 5000, 1, 5)")
    )
    draft.publish()

    def run_batch_and_count_input_rows(batch):
        ids = f"SELECT id FROM range({1000 * batch}, {1000 * batch + 1000}) UNION SELECT {batch}"
        batch_sql = f"SELECT string(id) AS id, '{batch}' AS batch FROM ({ids})"
        for name in JOBS[job][1]:
            input_df = spark.sql(f"SELECT {inputs[name]} FROM ({batch_sql})").coalesce(
                1
            )
            input_df.write.mode("append").parquet(str(tmp_path / name))
        return count_input_rows(
            spark,
            lambda: start_table_stream(
                job, str(tmp_path), store, OPTIONS
            ).awaitTermination(),
        )

    _, _, early_rows_read, _, late_rows_read = map(
        run_batch_and_count_input_rows, range(5)
    )
    assert late_rows_read <= early_rows_read + 10
    assert store.snapshot()[job].count() == (5004 if job == "matched_lines" else 5000)


@pytest.mark.parametrize(
    ("job", "name", "row"),
    [
        ("loaded_lines", "order_details", ["7"] * 5 + [None]),
        ("invoices", "typed_lines", [10] * 5),
    ],
)
def test_missing_column_fails_stream_until_file_is_fixed(
    spark, shop, tmp_path, job, name, row
):
    valid_table = create_local_df(spark, [row], INPUT_SCHEMAS[name]).toArrow()
    (tmp_path / name).mkdir()
    pq.write_table(
        valid_table.drop_columns("quantity"), tmp_path / name / "short.parquet"
    )
    with pytest.raises(StreamingQueryException, match="short.parquet lacks quantity"):
        start_table_stream(job, str(tmp_path), shop, OPTIONS).awaitTermination()
    pq.write_table(valid_table, tmp_path / name / "short.parquet")
    start_table_stream(job, str(tmp_path), shop, OPTIONS).awaitTermination()
    assert shop.snapshot()[job].count() == 1


def test_job_fails_when_checkpoint_is_lost(spark, shop, tmp_path):
    draft = shop.draft()
    draft.marks[sales.DAILY_SALES] = 5
    draft.publish()
    lines = LandingZone(spark, tmp_path / "lines", ORDER_DETAILS.ddl)
    lines.land((1, 10, 1, 1, Decimal(5)))
    with pytest.raises(StreamingQueryException, match="does not belong"):
        sales.maintain_daily_sales(lines.stream(), shop).awaitTermination()


def test_file_with_old_modification_time_is_still_read(spark, shop, tmp_path):
    lines = LandingZone(spark, tmp_path / "lines", ORDER_DETAILS.ddl)
    for line_id in (1, 2):
        existing_files = set((tmp_path / "lines").iterdir())
        lines.land((line_id, 10, 1, 1, Decimal(5)))
        if existing_files:
            for file in set((tmp_path / "lines").iterdir()) - existing_files:
                os.utime(file, (10**9, 10**9))
        sales.maintain_daily_sales(lines.stream(), shop).awaitTermination()
    assert collect_tuples(shop.snapshot()[sales.DAILY_SALES]) == [(JANUARY, 2, 10)]


@pytest.mark.parametrize(("files", "folders"), [(1, []), (6, []), (6, ["half"])])
def test_replay_delivers_rows_exactly_once_in_three_batches(
    spark, store, tmp_path, files, folders
):
    df = spark.range(0, 30, 1, files).selectExpr("id", "int(id % 2) AS half")
    df.write.partitionBy(*folders).parquet(str(tmp_path / "table"))
    stream = replay_as_stream(spark, str(tmp_path / "table"))
    query = publish_batches(
        stream, store, "copy", lambda batch, draft: draft.append("copy", batch)
    )
    query.awaitTermination()
    assert store.snapshot().marks == {"copy": 2}
    assert_same_rows(store.snapshot()["copy"], df)


def test_cli_streams_from_landing_zone(spark, store, awkward_dir, tmp_path):
    for name in ("orders", "order_details"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{awkward_dir}/feed_{name}.parquet", tmp_path / name)
    path_args = ["--landing", str(tmp_path), "--store", store.location]
    assert cli.main(["stream", "--table", "matched_lines", *path_args], spark) == 0
    joined_df = feeds.lines_with_orders(store.snapshot())
    assert_matches_sql(joined_df, STREAM_LINES_MEET_ORDERS, awkward_dir)


def test_concurrent_jobs_write_different_tables_in_same_store(spark, shop, tmp_path):
    lines = LandingZone(spark, tmp_path / "lines", ORDER_DETAILS.ddl)
    options = StreamOptions(interval="1 second")
    jobs = (sales.maintain_invoices, sales.maintain_daily_sales)
    active_queries = [job(lines.stream(), shop, options) for job in jobs]
    try:
        lines.land((1, 10, 1, 1, Decimal(5)))
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert collect_tuples(shop.snapshot()["invoices"]) == [(1, 10, JANUARY, 5)]
    assert collect_tuples(shop.snapshot()[sales.DAILY_SALES]) == [(JANUARY, 1, 5)]

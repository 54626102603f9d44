"""Run the connectors on a data folder and compare with Python's CSV reader and reference SQL."""

import csv
import io
from datetime import datetime
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import datasets
from tests.support import assert_matches_sql, fetch_sql_rows
from tillhouse.functions.text import NULL_MARKERS
from tillhouse.schema import FEEDS
from tillhouse.sources import queries, sql


def parse_csv_files(data_dir):
    """Yield the path, feed, header and records of each CSV file."""
    for path, text in fetch_sql_rows("FROM csv_files", data_dir):
        lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        yield path, FEEDS.get(PurePosixPath(path).stem), header, records


def parse_feed_records(data_dir):
    """Yield each feed record as a mapping from column name to raw string value."""
    for _, feed, header, records in parse_csv_files(data_dir):
        for record in records if feed else []:
            values = {
                h: v for h, v in zip(header, record) if v and v not in NULL_MARKERS
            }
            headers = feed.headers | {"remark": "Remark"}
            yield {"feed": feed.name} | {
                column: values.get(h) for column, h in headers.items()
            }


@pytest.fixture
def export_as_delivery(data_dir, sample_data, tmp_path):
    """Create a data folder whose feed tables contain the CSV export's records."""
    delivery_dir = datasets.write_empty_dataset(sample_data / "sf0.001", tmp_path)
    records = [
        row | {"received_at": datetime(2025, 1, 1)}
        for row in parse_feed_records(data_dir)
    ]
    for name in FEEDS:
        path = tmp_path / f"feed_{name}.parquet"
        rows = [record for record in records if record["feed"] == name]
        pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
    return delivery_dir


def get_accepted_database_rows(data_dir):
    accepted = {}
    for name, feed in FEEDS.items():
        predicates = [
            f"coalesce(length({f.name}), 0) <= {f.width}"
            for f in feed.fields
            if f.width
        ]
        predicates += [f"NOT {violation}" for violation in feed.table.rules.values()]
        for column, parent in feed.table.foreign_keys.items():
            predicates.append(f"{column} IN {[row[0] for row in accepted[parent]]}")
        query = f"SELECT {', '.join(feed.columns)} FROM db_{name} WHERE {' AND '.join(predicates)}"
        accepted[name] = fetch_sql_rows(query, data_dir)
    return accepted


def test_order_details_round_trip_through_database(spark, data_dir):
    actual_df = queries.database_append_and_read(spark, data_dir)
    assert_matches_sql(actual_df, sql.DATABASE_APPEND_AND_READ, data_dir)

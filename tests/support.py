"""Helpers for comparing results."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.datasets import TABLE_NAMES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name in {
        *TABLE_NAMES,
        *(path.stem for path in Path(data_dir).glob("*.parquet")),
    }:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as hashable tuples, preserving their order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(collect_tuples(expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
        expected = result.fetchall()
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    actual_rows = collect_tuples(actual)
    assert_same_rows(actual_rows, expected)
    assert not ordered or actual_rows == collect_tuples(expected)


def assert_unique_positive_keys(df: DataFrame, key_column: str) -> None:
    keys = [value for (value,) in df.select(key_column).collect()]
    assert len(set(keys)) == len(keys)
    assert all(value > 0 for value in keys)


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plans of all queries run in the block."""
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()
    start_ms = spark._jvm.System.currentTimeMillis()
    yield plans
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList().reverseIterator()
    while (
        executions.hasNext()
        and (execution := executions.next()).submissionTime() >= start_ms
    ):
        plans.append(execution.physicalPlanDescription())


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the rows its stages read from files and checkpoints."""
    return sum_stage_metric(spark, action, "inputRecords")


def sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    """Run an action and sum a metric, such as ``shuffleWriteBytes``, over all of its stages."""
    sc = spark._jsc.sc()

    def iter_stages() -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    new_stages = takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages())
    return sum(getattr(stage, metric)() for stage in new_stages)


def random_csv_texts(count: int, token_limit: int) -> list[str]:
    """Generate fuzz test inputs from characters that are significant to CSV parsing."""
    rng = random.Random(1)
    tokens = ["a", "é", " ", ",", ",", '"', '"', "\n", "\n", "\r\n"]
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)

"""DataFrame helpers for combining data and controlling query plans."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Frames = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Frames, label_col: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(dfs: Frames) -> dict[str, int]:
    """Count the rows of several DataFrames in a single action."""
    if not dfs:
        return {}
    labels_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(labels_df.groupBy("name").count().collect())


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def compute_content_hashes(dfs: Frames) -> dict[str, str]:
    """Return a content hash for each DataFrame that is independent of row order."""
    row_hash = "xxhash64(to_json(struct(*))) AS h"
    hash_dfs = {name: df.selectExpr(row_hash) for name, df in dfs.items()}
    digest = F.expr("concat(count(*), ':', sum(CAST(h AS decimal(20,0))))")
    return dict(
        sorted(union_with_label(hash_dfs, "name").groupBy("name").agg(digest).collect())
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so each column is evaluated once, before downstream filters.

    Spark pushes a filter below a projection by inlining the projected expressions, which
    re-evaluates expensive ones. It cannot push a filter through a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")


def with_stage_boundary(df: DataFrame) -> DataFrame:
    """Add a stage boundary to the lookup side of a skewed join.

    Adaptive query execution splits a skewed partition only if both join sides read directly from
    a shuffle, which is not the case for a side just grouped or joined on the same key. The boundary
    adds that shuffle and gives Spark the side's actual size, so it can broadcast the side if it is
    small and split the skewed partitions otherwise.
    """
    return df.hint("rebalance")

"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet options for large tables: delta encodings with Zstandard compression. Avoid them for
# narrow lookup tables, since Spark uses file size to decide whether to broadcast a table.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one disk and one JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents last for the session's lifetime."""
    shared = spark.conf.get(SHARED_FOLDER_SETTING, None)
    return f"{_get_session_folder(spark, shared)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), *, dense: bool = False
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back to avoid recomputation.

    Use this for wide DataFrames with several consumers: each gets column pruning, and joins are
    planned from the table's actual size. If ``dense`` is set, ``COMPACT_PARQUET_OPTIONS`` apply.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    writer = df.write.options(**COMPACT_PARQUET_OPTIONS) if dense else df.write
    # Dictionary encoding costs more than it saves on a table that is only read a few times.
    writer.option("parquet.enable.dictionary", False).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Save a DataFrame as a reliable checkpoint. Cheaper than ``materialize`` for narrow rows."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
    return df.checkpoint()


@cache
def _get_session_folder(spark: SparkSession, shared: str | None) -> str:
    shared = shared or spark.sparkContext.getCheckpointDir()
    if shared is None:
        if not is_local_mode(spark):
            raise TillhouseError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        shared = tempfile.gettempdir()
    return Folder(spark, shared).temporary_subfolder("tillhouse")

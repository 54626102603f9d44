"""Replay a stored table through a streaming job, for backfills or test runs."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillhouse.scratch import scratch_path
from tillhouse.streaming.batches import read_file_stream


def replay_as_stream(
    spark: SparkSession, location: str, num_batches: int = 3
) -> DataFrame:
    """Stream all rows of a Parquet table, unchanged, in roughly ``num_batches`` micro-batches.

    The table's files are streamed in place. It is copied first only if it has too few files, or if
    some of its columns exist only in partition directory names.
    """
    df = spark.read.parquet(location)
    files = df.inputFiles()
    if len(files) < num_batches or "=" in files[0].split("/")[-2]:
        location = scratch_path(spark, "landing")
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
            location
        )
        df = spark.read.schema(df.schema).parquet(location)
    return read_file_stream(
        spark, location, df.schema, ceil(len(df.inputFiles()) / num_batches)
    )

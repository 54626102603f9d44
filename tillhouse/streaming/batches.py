"""Shared streaming utilities: file sources, deduplication and micro-batch publishing."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import TillhouseError
from tillhouse.functions.text import quoted_name
from tillhouse.session import scoped_settings
from tillhouse.sources.store import Draft, Store

log = logging.getLogger(__name__)

_MISSING_COLUMN_SENTINEL = "'<this column is not in the file>'"

# State never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state settings for a streaming job.

    With an ``interval`` such as ``"1 minute"`` the job runs until stopped; without one it processes
    the available files and exits. ``state_partitions`` is fixed by the first run, and defaults to
    the session's shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, regardless of file age.

    If a file lacks a ``required`` column, or has a null in a required non-string column, the stream
    fails with the file's path before any of that batch is published. Fix the file in place and
    restart. By default all string columns are required. Missing optional columns are read as null,
    and columns outside the schema are ignored.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if required is None:
        required = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
    fields, missing_conditions = [], {}
    for field in schema:
        if field.name in required and isinstance(field.dataType, StringType):
            # Spark applies this default only when the file lacks the column, never for nulls.
            field = StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL},
            )
            missing_conditions[field.name] = (
                f"{field.name} <=> {_MISSING_COLUMN_SENTINEL}"
            )
        elif field.name in required:
            missing_conditions[field.name] = f"{field.name} IS NULL"
        fields.append(field)

    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(StructType(fields)).options(**options)
    stream_df = reader.parquet(path, recursiveFileLookup=True)
    if not missing_conditions:
        return stream_df
    when_clauses = " ".join(
        f"WHEN {condition} THEN raise_error(_metadata.file_path || ' lacks {name}')"
        for name, condition in missing_conditions.items()
    )
    # Embed the check in the row expression so that it runs before any filter can drop the row.
    validated_df = stream_df.selectExpr(
        f"inline(array(CASE {when_clauses} ELSE struct(*) END))"
    )
    return validated_df.select(
        [F.col(quoted_name(c)).alias(c, metadata={}) for c in schema.names]
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state holds every
    distinct row. ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them map-side. In a stream, ``current_timestamp`` is the batch timestamp
    and stays the same if the batch is retried.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*map(quoted_name, stream_df.columns))
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_first"))
        .filter("_is_first")
        .drop("_is_first")
    )


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    stage_batch: Callable[[DataFrame, Draft], None],
    options: StreamOptions | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft via ``stage_batch`` and publishes it.

    The batch id is committed with the data. On restart Spark replays at most the last batch, which
    is skipped if it was already published. The checkpoint is kept inside the store, under
    ``job_name``, so that it cannot be separated from the tables.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_published_id = draft.marks.get(job_name, -1)
        if batch_id not in (last_published_id, last_published_id + 1):
            raise TillhouseError(
                f"the checkpoint of {job_name} does not belong to this store's tables"
            )
        if batch_id == last_published_id:
            log.info("%s had already published batch %d", job_name, batch_id)
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        stage_batch(batch_df, draft)
        draft.marks[job_name] = batch_id
        draft.publish()

    options = options or StreamOptions()
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = dict(_STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    with scoped_settings(store.spark, settings):
        return writer.start(checkpointLocation=f"{store.location}/_streams/{job_name}")

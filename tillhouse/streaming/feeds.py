"""Streaming jobs over raw feeds. Results are independent of batch boundaries and arrival order.

Each micro-batch reads only the stored rows in the key ranges covering its ids, and writes each
range to separate files. An outlying old id therefore scans one old file, not all files since.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds.loading import (
    RECEIVED_AT,
    TYPE_VIOLATIONS,
    filter_complete_rows,
    cast_to_schema,
    get_latest_versions,
    load_versions,
)
from tillhouse.operators.frames import with_stage_boundary, union_all
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.operators.numbering import with_consecutive_keys
from tillhouse.schema import DIM_CUSTOMER, FEEDS
from tillhouse.scratch import checkpoint_df
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Draft, Snapshot, Store
from tillhouse.streaming.batches import (
    StreamOptions,
    deduplicate_stream,
    publish_batches,
)
from tillhouse.warehouse.dimensions import customer_members

LOADED_LINES = "loaded_lines"
ARRIVED_LINES = "arrived_lines"
ARRIVED_ORDERS = "arrived_orders"
MATCHED_LINES = "matched_lines"
CUSTOMER_VERSIONS = "customer_versions"


def load_lines(
    raw_lines: DataFrame, store: Store, options: StreamOptions | None = None
) -> StreamingQuery:
    """Clean, deduplicate and cast incoming order lines, and append them to ``loaded_lines``."""
    feed = FEEDS["order_details"]
    store.create_missing({LOADED_LINES: feed.ddl})
    deduplicated_df = deduplicate_stream(
        filter_complete_rows(raw_lines.drop(RECEIVED_AT), feed)
    )

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append(LOADED_LINES, batch_df)

    return publish_batches(
        cast_to_schema(deduplicated_df, feed).drop(TYPE_VIOLATIONS),
        store,
        LOADED_LINES,
        stage_batch,
        options,
    )


def match_lines_with_orders(
    raw_lines: DataFrame,
    raw_orders: DataFrame,
    store: Store,
    options: StreamOptions | None = None,
) -> StreamingQuery:
    """Join each line to its order and append it to ``matched_lines`` once both have arrived.

    Either side can arrive arbitrarily late, so both are stored in tables. Unlike stream-stream join
    state, tables let Spark split a skewed order across many tasks.
    """
    inputs = {
        ARRIVED_LINES: (raw_lines, FEEDS["order_details"]),
        ARRIVED_ORDERS: (raw_orders, FEEDS["orders"]),
    }
    schemas = {table: feed.ddl for table, (_, feed) in inputs.items()}
    schemas[MATCHED_LINES] = (
        f"{schemas[ARRIVED_LINES]}, customer_id bigint, order_date date"
    )
    store.create_missing(schemas)
    combined_df = union_all(
        filter_complete_rows(raw_df.drop(RECEIVED_AT), feed).select(
            F.struct("*").alias(table)
        )
        for table, (raw_df, feed) in inputs.items()
    )

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_df = checkpoint_df(batch_df)

        def append_new_rows(table: str) -> tuple[DataFrame, KeyRanges]:
            untyped_df = batch_df.filter(f"{table} IS NOT NULL").select(f"{table}.*")
            typed_df = checkpoint_df(
                cast_to_schema(untyped_df, inputs[table][1]).drop(TYPE_VIOLATIONS)
            )
            key_ranges = KeyRanges.around(typed_df, "order_id")
            return (
                draft.append(table, typed_df, key_ranges.number("order_id")),
                key_ranges,
            )

        existing_lines_df = draft[ARRIVED_LINES]
        appended = run_concurrently(store.spark, append_new_rows, inputs)
        (new_lines_df, line_ranges), (new_orders_df, order_ranges) = (
            appended[ARRIVED_LINES],
            appended[ARRIVED_ORDERS],
        )
        known_orders_df = draft[ARRIVED_ORDERS].filter(line_ranges.hold("order_id"))
        new_line_matches_df = new_lines_df.join(known_orders_df, "order_id")
        new_order_matches_df = existing_lines_df.filter(
            order_ranges.hold("order_id")
        ).join(new_orders_df, "order_id")
        draft.append(MATCHED_LINES, new_line_matches_df.union(new_order_matches_df))

    return publish_batches(
        deduplicate_stream(combined_df), store, MATCHED_LINES, stage_batch, options
    )


def lines_with_orders(snapshot: Snapshot) -> DataFrame:
    """Return the lines joined to their orders, plus unmatched lines with ``matched`` false."""
    order_ids_df = with_stage_boundary(
        snapshot[ARRIVED_ORDERS].select("order_id").distinct()
    )
    unmatched_df = snapshot[ARRIVED_LINES].join(order_ids_df, "order_id", "left_anti")
    matched_df = snapshot[MATCHED_LINES].withColumn("matched", F.lit(True))
    return union_all([matched_df, unmatched_df.withColumn("matched", F.lit(False))])


def upsert_customers(
    raw_customers: DataFrame, store: Store, options: StreamOptions | None = None
) -> StreamingQuery:
    """Upsert incoming customers into ``dim_customer``, keeping the most recently received record.

    Each customer's latest record is stored in ``customer_versions``, so that a late-arriving older
    record cannot overwrite it.
    """
    feed = FEEDS["customers"]
    version_schema = (
        f"{feed.ddl}, {RECEIVED_AT} {dict(raw_customers.dtypes)[RECEIVED_AT]}"
    )
    store.create_missing(
        {DIM_CUSTOMER.name: DIM_CUSTOMER.ddl, CUSTOMER_VERSIONS: version_schema}
    )

    def stage_batch(batch_df: DataFrame, draft: Draft) -> None:
        incoming_df = checkpoint_df(get_latest_versions(batch_df, feed))
        key_ranges = KeyRanges.around(incoming_df, "customer_id")
        existing_versions_df = draft[CUSTOMER_VERSIONS].filter(
            key_ranges.hold("customer_id")
        )
        existing_versions_df = existing_versions_df.join(
            incoming_df, "customer_id", "left_semi"
        )
        latest_df = checkpoint_df(
            get_latest_versions(incoming_df.unionByName(existing_versions_df), feed)
        )

        natural_key = "customer_id_source"
        dim_name = DIM_CUSTOMER.name
        existing_keys_df = (
            draft[dim_name]
            .filter(key_ranges.hold(natural_key))
            .select(natural_key, "customer_key")
        )
        joined_df = customer_members(latest_df).join(
            existing_keys_df, natural_key, "left"
        )
        numbered_df = with_consecutive_keys(
            joined_df, "spare_key", after=draft.last_key(dim_name)
        )
        upserts_df = numbered_df.withColumn(
            "customer_key", F.coalesce("customer_key", "spare_key")
        )
        changes = {
            CUSTOMER_VERSIONS: (latest_df, "customer_id"),
            dim_name: (upserts_df, natural_key),
        }
        run_concurrently(
            store.spark,
            lambda name: draft.upsert(name, *changes[name], key_ranges),
            changes,
        )

    return publish_batches(
        load_versions(raw_customers, feed),
        store,
        DIM_CUSTOMER.name,
        stage_batch,
        options,
    )

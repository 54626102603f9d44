"""Write customer history tables alongside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import Frames
from tillhouse.schema import MONEY_TOTAL
from tillhouse.sources.store import Snapshot, Store
from tillhouse.warehouse.history import customer_versions, versioned_sales

CUSTOMER_HISTORY = "customer_history"
VERSIONED_SALES = "versioned_sales"


def write_customer_history(raw_customers_df: DataFrame, store: Store) -> Snapshot:
    """Atomically rebuild both history tables from the operational tables and a raw customer feed.

    The feed must include every row received since the customers were stored, with ``received_at``.
    """
    draft = store.draft()
    draft.replace(
        CUSTOMER_HISTORY, customer_versions(draft["customers"], raw_customers_df)
    )
    draft.replace(VERSIONED_SALES, versioned_sales(draft, draft[CUSTOMER_HISTORY]))
    return draft.publish()


def sales_by_customer_version(tables: Frames) -> DataFrame:
    """Return each customer version with its ``line_count`` and ``revenue``, 0 if it has no sales."""
    join_keys = ["customer_id", "version_no"]
    measures = (F.expr("count(*) AS lines"), F.expr("sum(total_price) AS amount"))
    totals_df = tables[VERSIONED_SALES].groupBy(join_keys).agg(*measures)
    history_df = tables[CUSTOMER_HISTORY]
    return history_df.join(totals_df, join_keys, "left").selectExpr(
        *history_df.columns,
        "nvl(lines, 0) AS line_count",
        f"CAST(nvl(amount, 0) AS {MONEY_TOTAL}) AS revenue",
    )

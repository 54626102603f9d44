"""Table-wide keys, ranks and running totals, without moving all rows to a single partition.

Rows are range-partitioned into sorted blocks and checkpointed, so their positions are stable even
if executors are lost. A row's number is its position in its block plus the sizes of all preceding
blocks. Each block is one partition, and only one summary row per block is collected to the driver.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.scratch import checkpoint_df

Order = Sequence[Column | str]


def get_max_key(df: DataFrame, key_col: str) -> Column:
    """Return the maximum key as a scalar subquery, defaulting to 0 if there are no rows."""
    return df.selectExpr(f"coalesce(max({key_col}), 0)").scalar()


def with_consecutive_keys(
    df: DataFrame, key_col: str, order_by: Order = (), after: DataFrame | int = 0
) -> DataFrame:
    """Assign consecutive keys in ``order_by`` order, or in arbitrary order if none is given.

    Keys continue from ``after``, which is either the last key used or a single-column DataFrame
    of existing keys, whose maximum is taken. The result is checkpointed and safe to reuse.
    """
    blocks_df = checkpoint_df(_assign_blocks(df, order_by))
    positions_df = blocks_df.selectExpr("_block", "_place")
    last_key = after
    if isinstance(after, DataFrame):
        # Treat the existing keys as block -1 to compute their maximum in the same pass.
        positions_df = positions_df.union(after.selectExpr("-1", "*"))
        last_key = 0
    summaries = _collect_block_summaries(positions_df, "max(_place) AS end")
    if summaries and summaries[0]["_block"] < 0:
        last_key = summaries.pop(0).end
    return blocks_df.selectExpr(
        f"{_build_global_rank_sql(summaries)} + {last_key} AS {key_col}", *df.columns
    )


def with_distinct_keys(df: DataFrame, key_col: str, order_by: Order) -> DataFrame:
    """Assign unique positive keys, allowing gaps, without a shuffle or an extra pass.

    Each partition is sorted first so that a retried task assigns the same keys.
    """
    key_sql = f"monotonically_increasing_id() + 1 AS {key_col}"
    return df.sortWithinPartitions(*order_by).selectExpr(key_sql, "*")


def with_running_total(df: DataFrame, amount_col: str, order_by: Order) -> DataFrame:
    """Add ``rank_no``, plus the ``running_total`` and ``grand_total`` of an exact numeric column."""
    blocks_df = checkpoint_df(_assign_blocks(df, order_by))
    summaries = _collect_block_summaries(
        blocks_df, f"coalesce(sum({amount_col}), 0) AS total"
    )
    *prefix_sums, grand_total = accumulate(
        (block.total for block in summaries), initial=0
    )
    block_cumsum_sql = f"sum({amount_col}) OVER (PARTITION BY _block ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return blocks_df.selectExpr(
        *df.columns,
        f"{_build_global_rank_sql(summaries)} AS rank_no",
        f"{_build_block_lookup_sql(summaries, prefix_sums)} + {block_cumsum_sql} AS running_total",
        f"{grand_total} AS grand_total",
    )


def _assign_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    if order_by:
        # Break ties by source partition id so rows with equal sort keys can span several blocks.
        tagged_df = df.selectExpr("*", "spark_partition_id() AS _origin")
        df = tagged_df.repartitionByRange(*order_by, "_origin").drop("_origin")
        df = df.sortWithinPartitions(*order_by)
    position_exprs = (
        "spark_partition_id() AS _block",
        "monotonically_increasing_id() AS _place",
    )
    return df.selectExpr("*", *position_exprs)


def _collect_block_summaries(blocks_df: DataFrame, *extra_aggs: str) -> list[Row]:
    aggs = map(F.expr, ("count(*) AS size", "min(_place) AS start", *extra_aggs))
    return sorted(blocks_df.groupBy("_block").agg(*aggs).collect())


def _build_global_rank_sql(summaries: list[Row]) -> str:
    """Build a SQL expression for a row's 1-based position in the whole table."""
    first_ranks = accumulate((block.size for block in summaries), initial=1)
    offsets = (
        first_rank - block.start for block, first_rank in zip(summaries, first_ranks)
    )
    return f"_place + {_build_block_lookup_sql(summaries, offsets)}"


def _build_block_lookup_sql(summaries: list[Row], values: Iterable) -> str:
    """Build a SQL lookup of ``values`` by block id. Empty blocks have no summary and map to 0."""
    values_by_block = {
        summary["_block"]: value for summary, value in zip(summaries, values)
    }
    entries = (
        str(values_by_block.get(block_id, 0))
        for block_id in range(max(values_by_block, default=0) + 1)
    )
    return f"array({', '.join(entries)})[_block]"

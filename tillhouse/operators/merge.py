"""Join-based merge operations for tables that do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.numbering import with_consecutive_keys


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    Spark drops duplicates within each task before the shuffle, so a hot key costs one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_col: str,
    surrogate_key: str | None = None,
) -> DataFrame:
    """Upsert ``source_df``, which must have one row per key, into ``target_df`` (SCD Type 1).

    Matched rows take all source values, including nulls, and keep their surrogate key. Unmatched
    target rows are unchanged. New rows get surrogate keys after the current maximum, in key order.
    """
    id_cols = [surrogate_key, key_col] if surrogate_key else [key_col]
    values_sql = f"struct({', '.join(name for name in target_df.columns if name not in id_cols)})"
    updated_df = (
        target_df.join(
            source_df.selectExpr(key_col, f"{values_sql} AS _incoming"), key_col, "left"
        )
        .selectExpr(*id_cols, f"coalesce(_incoming, {values_sql}) AS _values")
        .selectExpr(*id_cols, "_values.*")
    )
    inserts_df = _anti_join(source_df, target_df.select(key_col))
    if surrogate_key:
        inserts_df = with_consecutive_keys(
            inserts_df, surrogate_key, [key_col], target_df.select(surrogate_key)
        )
    return updated_df.unionByName(inserts_df)


def insert_missing(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Insert combinations of the string columns ``key_cols`` that are missing from ``target_df``.

    Existing rows are unchanged. Nulls and empty strings compare equal and are written as null in
    new rows. New rows get surrogate keys after the current maximum, in key order with nulls first.
    """
    normalized_keys = [f"coalesce({key}, '') AS {key}" for key in key_cols]
    missing_df = _anti_join(
        source_df.selectExpr(*normalized_keys).distinct(),
        target_df.selectExpr(*normalized_keys),
    )
    inserts_df = with_consecutive_keys(
        missing_df, surrogate_key, key_cols, target_df.select(surrogate_key)
    )
    return target_df.unionByName(inserts_df.replace("", None, list(key_cols)))


def upsert_preview(
    target_df: DataFrame, source_df: DataFrame, key_col: str, surrogate_key: str
) -> DataFrame:
    """Dry-run ``upsert``, returning ``natural_id``, ``stored_key``, ``action``, ``changed_columns``.

    The action is ``insert``, ``update``, or ``stale`` for a target row with no matching source row.
    Matched rows with no changes are omitted.
    """
    value_cols = sorted(
        name for name in target_df.columns if name not in (key_col, surrogate_key)
    )
    diff_sql = ", ".join(
        f"IF({name} <=> _new.{name}, NULL, '{name}')" for name in value_cols
    )
    target_changes_df = (
        target_df.join(
            source_df.selectExpr(key_col, "struct(*) AS _new"), key_col, "left"
        )
        .selectExpr(
            f"{key_col} AS natural_id",
            f"{surrogate_key} AS stored_key",
            "IF(_new IS NULL, 'stale', 'update') AS action",
            f"IF(_new IS NULL, array(), array_compact(array({diff_sql}))) AS changed_columns",
        )
        .filter("action = 'stale' OR size(changed_columns) > 0")
    )
    inserts_df = _anti_join(source_df, target_df.select(key_col)).selectExpr(
        f"{key_col} AS natural_id",
        "NULL AS stored_key",
        "'insert' AS action",
        "array() AS changed_columns",
    )
    return target_changes_df.unionByName(inserts_df)


def _anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df``, which is deduplicated before the shuffle."""
    return df.join(keys_df.distinct(), keys_df.columns, "left_anti")

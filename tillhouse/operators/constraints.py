"""Database constraint checks, implemented as queries that return violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import Frames, union_with_label, union_all
from tillhouse.schema import TABLES, Table


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys).agg(F.expr("count(*) AS row_count")).filter("row_count > 1")
    )


def missing_parents(child_keys: DataFrame, parent_keys: DataFrame | str) -> DataFrame:
    """Return orphaned foreign keys with their ``row_count``. Null keys are ignored.

    If ``child_keys`` contains both sides, ``parent_keys`` names the column that flags parent rows.
    Uses a single aggregation instead of a join, so hot keys are combined map-side.
    """
    if isinstance(parent_keys, str):
        combined = child_keys.withColumnRenamed(parent_keys, "is_held")
    else:
        combined = child_keys.selectExpr("*", "false AS is_held").union(
            parent_keys.selectExpr("*", "true")
        )
    keys = combined.drop("is_held").columns
    return (
        combined.groupBy(*keys)
        .agg(
            F.expr(f"count({', '.join(keys)}) AS row_count"),
            F.expr("any(is_held) AS is_held"),
        )
        .filter("row_count > 0 AND NOT is_held")
        .drop("is_held")
    )


def constraint_report(tables: Frames) -> DataFrame:
    """Return the number of violating rows for each declared constraint of the twelve tables.

    The columns are ``table_name``, ``kind``, ``subject`` (the column names or rule name) and
    ``violations``.
    """
    dfs = {name: tables[name] for name in TABLES}
    reports = {
        name: union_all(
            [
                _count_row_violations(table, dfs[name]),
                *_count_key_violations(table, dfs),
            ]
        )
        for name, table in TABLES.items()
    }
    return union_with_label(reports, "table_name")


def _count_row_violations(table: Table, df: DataFrame) -> DataFrame:
    """Count violations of all row-level constraints in a single scan."""
    checks = [
        *(
            ("not_null", f.name, f"{f.name} IS NULL")
            for f in table.fields
            if f.required
        ),
        *(
            ("width", f.name, f"length({f.name}) > {f.width}")
            for f in table.fields
            if f.width
        ),
        *(("rule", name, predicate) for name, predicate in table.rules.items()),
    ]
    stack_args = ", ".join(
        f"'{kind}', '{subject}', count_if({predicate})"
        for kind, subject, predicate in checks
    )
    return df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (kind, subject, violations)"
    )


def _count_key_violations(table: Table, dfs: Frames) -> list[DataFrame]:
    df = dfs[table.name]
    checks = [("primary_key", table.key, repeated_keys(df, [table.key]))]
    if table.unique:
        checks.append(
            ("unique", ", ".join(table.unique), repeated_keys(df, table.unique))
        )
    for column, parent in table.foreign_keys.items():
        orphans = missing_parents(
            df.select(column), dfs[parent].select(TABLES[parent].key)
        )
        checks.append(("foreign_key", column, orphans))
    total_expr = "coalesce(sum(row_count), 0) AS violations"
    return [
        violations.selectExpr(
            f"'{kind}' AS kind", f"'{subject}' AS subject", total_expr
        )
        for kind, subject, violations in checks
    ]

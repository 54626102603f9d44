"""Copy tables between a store and a relational database."""

from collections.abc import Iterable, Mapping

from tillhouse.errors import MissingColumnsError
from tillhouse.plans.refresh import log_row_counts
from tillhouse.schema import TABLES
from tillhouse.sources.database import Database
from tillhouse.sources.store import Store


def copy_to_database(
    store: Store, database: Database, table_names: Iterable[str] = TABLES
) -> dict[str, int]:
    """Append tables from a single store snapshot to the database tables of the same name.

    Missing tables are created. Parent tables are written first so that the database can enforce
    foreign keys. Returns the number of rows written per table.
    """
    snapshot, row_counts = store.snapshot(), {}
    for name in sorted(table_names, key=list(TABLES).index):
        database.create(name, TABLES[name])
        row_counts[name] = database.append(name, snapshot[name])
    return row_counts


def copy_from_database(
    database: Database, store: Store, source_tables: Mapping[str, str]
) -> dict[str, int]:
    """Overwrite store tables with their mapped database tables in a single commit.

    Column matching ignores case and underscores, so ``CustomerID`` maps to ``customer_id``.
    Keys are preserved, so a refresh continues from the imported state. Returns the row count
    per table.
    """
    transaction = store.draft()
    for name, source in source_tables.items():
        table = TABLES[name]
        source_columns = {
            _normalize_column_name(column): column
            for column in database.columns(source)
        }
        if missing := [
            column
            for column in table.columns
            if _normalize_column_name(column) not in source_columns
        ]:
            raise MissingColumnsError(f"{source} lacks {', '.join(missing)}")
        columns = [
            source_columns[_normalize_column_name(column)] for column in table.columns
        ]
        transaction.replace(
            name, database.read(source, columns[0], columns).toDF(*table.columns)
        )
    return log_row_counts(transaction.publish(), source_tables)


def _normalize_column_name(column: str) -> str:
    return column.replace("_", "").lower()

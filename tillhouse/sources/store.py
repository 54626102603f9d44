"""A versioned store of Parquet tables with atomic multi-table commits.

Data files are never modified or removed. A job writes new directories through a ``Draft`` and then
publishes one small manifest that lists the paths of every table. Readers use the latest manifest,
so changes become visible atomically and a failed job needs no cleanup. Jobs may run concurrently
as long as they write to different tables.

    <store>/_versions/<number>.json     the published manifests
    <store>/_drafts/<run id>.json       the progress of a resumable run
    <store>/<table>/write=<id>/         the Parquet files of one write
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from typing import NotRequired, TypedDict
from urllib.parse import quote, unquote, urlparse

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import (
    AlreadyAppliedError,
    ConcurrentWriteError,
    MissingTablesError,
)
from tillhouse.folder import Folder, get_input_file_uris
from tillhouse.operators.frames import count_rows, create_empty_df
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.schema import TABLES, Table
from tillhouse.scratch import COMPACT_PARQUET_OPTIONS

# Temporary partition column that splits a write into separate files. Not part of the table schema.
_FILE_PART_COLUMN = "file_part"


class ManifestEntry(TypedDict):
    """Manifest metadata for a table. Paths inside the store are relative, so it can be moved.

    ``last_key`` caches the maximum key; ``since`` lists the paths written after it was computed.
    """

    schema: str
    paths: list[str]
    last_key: NotRequired[int]
    since: NotRequired[list[str]]


class Manifest(TypedDict):
    """A store version: its tables and the commit markers of applied micro-batches and runs."""

    tables: dict[str, ManifestEntry]
    marks: dict[str, int]


class Store:
    """A versioned table store at the given location, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest published version, isolated from later changes."""
        return Snapshot(self, *self._latest())

    def draft(self) -> "Draft":
        """Start a draft based on the latest published version."""
        return Draft(self, *self._latest())

    def create_missing(self, schemas: Mapping[str, str]) -> list[str]:
        """Publish an empty table for each one that does not exist yet, and return their names."""
        draft = self.draft()
        missing = [name for name in schemas if name not in draft]
        for name in missing:
            draft.create(name, schemas[name])
        if missing:
            draft.publish()
        return missing

    def _latest(self) -> tuple[int, Manifest]:
        """Return the latest version number and its manifest.

        Versions are consecutive, so a binary search finds the latest without listing them all.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_get_version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return 0, Manifest(tables={}, marks={})
        version = (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )
        return version, json.loads(self.folder.read_text(_get_version_path(version)))


class Snapshot(Mapping[str, DataFrame]):
    """One version of a store, as a mapping from table name to DataFrame."""

    def __init__(self, store: Store, version: int, manifest: Manifest):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.marks = dict(manifest["marks"])
        self._published = manifest
        self._entries = dict(manifest["tables"])
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def __contains__(self, name: object) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_partition_columns(name)
        return (
            df.selectExpr(*TABLES[name].columns) if _get_partition_columns(name) else df
        )

    def with_partition_columns(self, name: str) -> DataFrame:
        """Return a table including its partition columns, to allow partition pruning."""
        self.require([name])
        return self._read(name, self._entries[name]["paths"])

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingTablesError`` if any of the given tables does not exist."""
        if missing := [name for name in names if name not in self]:
            raise MissingTablesError(
                f"{self.store.location} has no table {', '.join(missing)}"
            )

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each table, or 0 for a table that does not exist."""
        names = list(names)
        counts = count_rows({name: self[name] for name in names if name in self})
        return {name: counts.get(name, 0) for name in names}

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List directories left by earlier versions and abandoned drafts, for retention cleanup."""
        paths = (path for entry in self._entries.values() for path in entry["paths"])
        referenced_dirs = {"/".join(path.split("/")[:2]) for path in paths}
        folder = self.store.folder
        all_dirs = {
            f"{name}/{child}" for name in self for child in folder.names_in(name)
        }
        return [
            f"{folder.location}/{path}" for path in sorted(all_dirs - referenced_dirs)
        ]

    def _read(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given paths of a table. Files are immutable, so the file listing is cached."""
        cache_key = (name, self._entries[name]["schema"], *paths)
        if cache_key not in self._opened:
            self._opened[cache_key] = _read_table(self.store, *cache_key)
        return self._opened[cache_key]


class Draft(Snapshot):
    """An open transaction. It reads its own writes; others see them only after ``publish``.

    Different tables may be written from different threads.
    """

    def create(self, name: str, schema: str) -> None:
        """Create an empty table from a DDL schema string."""
        self._entries[name] = ManifestEntry(schema=schema, paths=[])

    def attach(self, table: Table, location: str) -> None:
        """Register Parquet data with the declared schema as an unpartitioned table, in place."""
        if table.partitions:
            raise ValueError(
                f"{table.name} has a layout of its own and must be written"
            )
        path = Folder(self.spark, location).location
        self._entries[table.name] = ManifestEntry(schema=table.ddl, paths=[path])

    def replace(self, name: str, df: DataFrame, *, dense: bool = False) -> None:
        """Overwrite a table with ``df``. Set ``dense`` to use the compact Parquet encoding."""
        self._write(name, df, kept=None, dense=dense)

    def append(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return them as stored.

        Rows with different values of ``partition_expr`` are written to separate files.
        """
        existing_paths = self._entries[name]["paths"] if name in self else None
        self._write(name, self._as_stored(name, df), existing_paths, partition_expr)
        return self._read(name, self._entries[name]["paths"][-1:])

    def upsert(
        self, name: str, df: DataFrame, key: str, ranges: KeyRanges | None = None
    ) -> None:
        """Replace existing rows that match on ``key`` and insert the rest.

        Only files containing a matching key are rewritten, each separately, and incoming rows are
        split into files by ``ranges``. This keeps each file's key range narrow for data skipping.
        ``df`` is evaluated several times, so materialize it first.
        """
        ranges = ranges or KeyRanges.around(df, key)
        keys_df = df.select(key)
        if name in self and (
            matched_files := _find_files_with_keys(
                self[name], keys_df, ranges.hold(key)
            )
        ):
            unchanged_files = set(map(unquote, get_input_file_uris(self[name]))) - set(
                matched_files
            )
            retained_paths = [
                file.removeprefix(f"{self.store.location}/")
                for file in sorted(unchanged_files)
            ]
            existing_df = self._read(name, matched_files).withColumn(
                _FILE_PART_COLUMN, F.xxhash64("_metadata.file_path")
            )
            self._write(
                name,
                existing_df.join(keys_df, key, "left_anti"),
                retained_paths,
                F.col(_FILE_PART_COLUMN),
            )
        self.append(name, df, ranges.number(key))

    def last_key(self, name: str) -> int:
        """Return a table's maximum primary key, or 0. Only files not yet scanned are read."""
        entry = self._entries[name]
        unscanned_df = self._read(name, entry.get("since", entry["paths"]))
        candidates = (
            entry.get("last_key"),
            unscanned_df.selectExpr(f"max({TABLES[name].key})").first()[0],
        )
        max_key = max((key for key in candidates if key is not None), default=0)
        self._entries[name] = entry | {"last_key": max_key, "since": []}
        return max_key

    def claim(self, run_id: str) -> None:
        """Record the run id in this draft so that the run cannot be applied twice."""
        marker = f"run {run_id}"
        if marker in self.marks:
            raise AlreadyAppliedError(
                f"{marker} has already been applied to {self.store.location}"
            )
        self.marks[marker] = self.version

    def save_progress(self, run_id: str) -> None:
        """Save the draft's table entries so that the same run can ``resume`` later."""
        self.store.folder.create_text(
            _get_draft_path(run_id), json.dumps(self._entries, indent=1)
        )

    def resume(self, run_id: str, names: Iterable[str]) -> bool:
        """Restore the given tables from the run's saved progress; return False if it has none."""
        if not self.store.folder.exists(_get_draft_path(run_id)):
            return False
        saved_entries = json.loads(self.store.folder.read_text(_get_draft_path(run_id)))
        self._entries.update({name: saved_entries[name] for name in names})
        return True

    def publish(self) -> Snapshot:
        """Commit all changes atomically on top of the latest published version.

        Raises ``ConcurrentWriteError`` if a concurrent commit changed any of the same tables.
        """
        base = self._published
        tables = _get_changed_entries(base["tables"], self._entries)
        marks = _get_changed_entries(base["marks"], self.marks)
        latest = Snapshot(self.store, self.version, base)
        while True:
            if conflicts := sorted(
                tables.keys() & _get_changed_entries(base["tables"], latest._entries)
            ):
                raise ConcurrentWriteError(
                    f"another job has changed {', '.join(conflicts)}"
                )
            manifest = Manifest(
                tables=latest._entries | tables, marks=latest.marks | marks
            )
            version = latest.version + 1
            manifest_json = json.dumps(manifest, indent=1)
            try:
                self.store.folder.create_text(_get_version_path(version), manifest_json)
            except FileExistsError:
                latest = self.store.snapshot()
            else:
                published = Snapshot(self.store, version, manifest)
                published._opened = self._opened
                return published

    def _as_stored(self, name: str, df: DataFrame) -> DataFrame:
        if name in TABLES or name not in self:
            return df
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self[name].dtypes)
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        kept: list[str] | None,
        partition_expr: Column | None = None,
        dense: bool = False,
    ) -> None:
        """Write ``df`` to a table, retaining the ``kept`` paths. None creates or replaces it."""
        table = TABLES.get(name)
        extra_columns = [] if partition_expr is None else [_FILE_PART_COLUMN]
        df = df.withColumn(_FILE_PART_COLUMN, partition_expr) if extra_columns else df
        df = table.conform(df, *extra_columns) if table else df
        path = f"{name}/write={uuid.uuid4().hex}"
        writer = (
            df.write.partitionBy(_FILE_PART_COLUMN)
            if extra_columns
            else _build_writer(df, table)
        )
        if dense or (table and table.dense):
            writer = writer.options(**_get_compact_parquet_options(df))
        writer.parquet(f"{self.store.location}/{path}")

        schema = ", ".join(
            f"{column} {dtype}"
            for column, dtype in df.dtypes
            if column != _FILE_PART_COLUMN
        )
        base_entry = {"schema": schema} if kept is None else self._entries[name]
        since_update = (
            {"since": [*base_entry["since"], path]} if "since" in base_entry else {}
        )
        self._entries[name] = (
            base_entry | since_update | {"paths": [*(kept or []), path]}
        )


def _read_table(store: Store, name: str, schema: str, *paths: str) -> DataFrame:
    partition_columns = _get_partition_columns(name)
    derived_fields = (
        f"{column} int"
        for column in partition_columns
        if column not in TABLES[name].columns
    )
    schema = ", ".join([schema, *derived_fields])
    if not paths:
        return create_empty_df(store.spark, schema)
    locations = [
        path if urlparse(path).scheme else f"{store.location}/{path}" for path in paths
    ]
    reader = store.spark.read.schema(schema)
    if not partition_columns:
        return reader.parquet(*locations, recursiveFileLookup=True)
    return (
        reader.option("basePath", f"{store.location}/{name}")
        .parquet(*locations)
        .drop("write")
    )


def _find_files_with_keys(
    table_df: DataFrame, keys_df: DataFrame, range_filter: Column
) -> list[str]:
    if not table_df.inputFiles():
        return []
    candidates_df = table_df.select(*keys_df.columns, "_metadata.file_path").filter(
        range_filter
    )
    files_df = (
        candidates_df.join(keys_df, keys_df.columns, "left_semi")
        .select("file_path")
        .distinct()
    )
    return sorted(unquote(row.file_path) for row in files_df.collect())


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}


def _get_partition_columns(name: str) -> list[str]:
    return list(TABLES[name].partitions) if name in TABLES else []


def _build_writer(df: DataFrame, table: Table | None) -> DataFrameWriter:
    if table is None or not table.partitions:
        return df.write
    partition_exprs = {column: F.expr(sql) for column, sql in table.partitions.items()}
    options = {
        f"parquet.bloom.filter.enabled#{column}": True for column in table.bloom_filters
    }
    options["parquet.bloom.filter.adaptive.enabled"] = True
    options["parquet.page.row.count.limit"] = table.page_rows
    return (
        df.withColumns(partition_exprs)
        .write.partitionBy(*partition_exprs)
        .options(**options)
    )


def _get_compact_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return compact write options. Ids and keys are smaller with delta than dictionary encoding."""
    id_columns = (column for column, dtype in df.dtypes if dtype == "bigint")
    return COMPACT_PARQUET_OPTIONS | {
        f"parquet.enable.dictionary#{column}": "false" for column in id_columns
    }


def _get_version_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _get_draft_path(run_id: str) -> str:
    return f"_drafts/{quote(run_id, safe='')}.json"

"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.operators.frames import create_empty_df
from tillhouse.schema import Table
from tillhouse.scratch import is_local_mode, scratch_path

SETTINGS_PREFIX = "spark.tillhouse.jdbc."

# Derby reads these at database startup. A temporary database needs no durable transaction log.
_TEMP_DATABASE_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.rowLocking": "false",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.pageCacheSize": "16000",
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True)
class Database:
    """A JDBC connector. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` is the maximum number of tasks that read or write concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.tillhouse.jdbc.*``, or None if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a temporary Derby database in the driver JVM, for testing in local mode."""
        if not is_local_mode(spark):
            raise TillhouseError(
                f"name a database that executors reach in {SETTINGS_PREFIX}url"
            )
        location = urlparse(scratch_path(spark, "database"))
        backend = "directory" if location.scheme == "file" else "memory"
        database = cls(spark, f"jdbc:derby:{backend}:{location.path};create=true")
        settings = _TEMP_DATABASE_SETTINGS | {
            "derby.stream.error.file": f"{location.path}.log"
        }
        with _default_system_properties(spark, settings), database._connection():
            return database

    def create(self, name: str, table: Table) -> None:
        """Create an empty table with the declared schema if it does not already exist."""
        self._write(name, create_empty_df(self.spark, table.ddl), "ignore")

    def append(self, name: str, df: DataFrame) -> int:
        """Append uniquely keyed rows to a table by column name and return the row count.

        Spark commits each task separately, so a failed job would leave a partial write and a
        retried task would create duplicates. Tasks therefore write to a staging table, which a
        single statement copies into the target: either every row is inserted once, or none is.
        """
        expected_count = df.count()
        staging = f"staging_{uuid.uuid4().hex[:16]}"
        self._write(staging, df.limit(0), "errorifexists")
        try:
            self._write(staging, df, "append")
            self._move(
                staging, name, ", ".join(self._quoted(df.columns)), expected_count
            )
        finally:
            self._execute(f"DROP TABLE {staging}")
        return expected_count

    def columns(self, name: str) -> list[str]:
        """Return a table's column names as reported by the database."""
        return self._reader().option("dbtable", name).load().columns

    def read(self, name: str, key: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read columns of a table in parallel, range-partitioned on its numeric key."""
        (quoted_key,) = self._quoted([key])
        bounds_sql = f"SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {name}"
        min_key, max_key = self._reader().option("query", bounds_sql).load().first()
        reader = self._reader().option("dbtable", name)
        if min_key is not None:
            reader = reader.options(
                partitionColumn=key, lowerBound=min_key, upperBound=max_key
            )
        return reader.load().select(*columns)

    @property
    def _spark_options(self) -> dict[str, str | int]:
        batch_options = {"batchsize": self.batch_size, "fetchsize": self.batch_size}
        return {
            "url": self.url,
            "numPartitions": self.connections,
            **batch_options,
            **self.options,
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._spark_options)

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(dbtable=name, **self._spark_options).mode(
            mode
        ).save()

    def _move(
        self, staging: str, target: str, columns: str, expected_count: int
    ) -> None:
        """Insert the staged rows and commit if the count matches, retrying with DISTINCT if not."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            for select in ("SELECT", "SELECT DISTINCT"):
                insert_sql = f"INSERT INTO {target} ({columns}) {select} {columns} FROM {staging}"
                try:
                    if (
                        connection.createStatement().executeLargeUpdate(insert_sql)
                        == expected_count
                    ):
                        connection.commit()
                        return
                finally:
                    connection.rollback()
        raise TillhouseError(
            f"the rows for {target} changed while they were sent; none was added"
        )

    def _quoted(self, columns: Sequence[str]) -> list[str]:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [quote + column.replace(quote, quote * 2) + quote for column in columns]

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def _default_system_properties(
    spark: SparkSession, properties: Mapping[str, str]
) -> Iterator[None]:
    """Set JVM system properties within a ``with`` block, without overriding existing values."""
    system = spark._jvm.java.lang.System
    unset_names = [name for name in properties if system.getProperty(name) is None]
    try:
        for name in unset_names:
            system.setProperty(name, properties[name])
        yield
    finally:
        for name in unset_names:
            system.clearProperty(name)

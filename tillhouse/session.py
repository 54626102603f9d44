"""Helpers for building a Spark session, scoping its settings and running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Performance tuning only. None of these settings affects results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A reload generates more classes than the default codegen cache holds, and every micro-batch
    # needs the same ones again. They can be reused only if all queries share a class loader.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Build the CLI session. Master, memory and shuffle partitions come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action in a background thread.

    Actions inherit the caller's job group. Exiting the block waits for all of them to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, so small tables do not leave cores idle."""
    with background_jobs(spark) as submit:
        futures = {item: submit(action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}

"""Exceptions that job callers are expected to handle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


class TillhouseError(Exception):
    """Base class for all errors that the library raises explicitly."""


class MissingColumnsError(TillhouseError):
    """A feed or DataFrame is missing columns required by its table."""


class MissingTablesError(TillhouseError, KeyError):
    """Tables required by a job are missing from the store."""

    __str__ = TillhouseError.__str__


class MalformedExportError(TillhouseError):
    """A CSV export is missing, or one of its feed files cannot be read safely."""


class ConcurrentWriteError(TillhouseError):
    """Another job modified a table while this job was preparing to write to it."""


class AlreadyAppliedError(TillhouseError):
    """A run that appends rows was retried after it had already been published."""


class LoadRefusedError(TillhouseError):
    """A delivery violates constraints, so none of its rows were published.

    ``violations`` holds the rejected rows with reasons; ``counts`` holds the rejections per feed.
    """

    def __init__(self, violations: DataFrame, counts: Mapping[str, int]):
        self.violations = violations
        self.counts = dict(counts)
        details = ", ".join(
            f"{feed}: {count}" for feed, count in counts.items() if count
        )
        super().__init__(f"load refused, rows break constraints ({details})")

"""A few tight ranges around the keys of a batch, so that a large table is read only there.

The least and the greatest key alone would not do: one stray old id stretches them over the whole
history. Keys are therefore counted into bins that widen with their distance from the median, as
floating-point numbers do, and the ranges are cut at the widest gaps between the bins.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32

# With so many bins per doubling of the distance, at most 2 x 65 x 64 of them are collected.
_BINS_PER_OCTAVE = 64


@dataclass(frozen=True)
class KeyRanges:
    """Disjoint, ascending pairs of a first and a last bigint key."""

    bounds: tuple[tuple[int, int], ...]

    @classmethod
    def around(cls, rows: DataFrame, key: str) -> "KeyRanges":
        """At most ``MAX_RANGES`` ranges that hold every key of the rows that is not null."""
        keys = rows.selectExpr(f"{key} AS key").filter("key IS NOT NULL")
        median = keys.selectExpr("percentile_approx(key, 0.5, 100)").scalar()
        bins = (
            keys.withColumn("offset", F.col("key").cast("double") - median)
            .groupBy(
                F.expr(
                    f"signum(offset) * ceil(log2(1 + abs(offset)) * {_BINS_PER_OCTAVE})"
                )
            )
            .agg(F.min("key"), F.max("key"), F.count("*"))
        )
        if not (found := sorted(row[1:] for row in bins.collect())):
            return cls(())
        firsts, lasts, counts = zip(*found)
        low, high = np.searchsorted(
            np.cumsum(counts), np.array([0.25, 0.75]) * sum(counts)
        )
        # A gap much narrower than the bulk of the batch would skip too little to be worth a cut.
        least_gap = max(1, (lasts[high] - firsts[low]) // 8)
        gaps = sorted((firsts[at] - lasts[at - 1], at) for at in range(1, len(found)))
        cuts = sorted(at for gap, at in gaps[1 - MAX_RANGES :] if gap > least_gap)
        runs = pairwise([0, *cuts, len(found)])
        return cls(tuple((firsts[start], lasts[end - 1]) for start, end in runs))

    def hold(self, key: str) -> Column:
        """The condition that a key lies in one of the ranges, in a form that reaches the scan."""
        tests = (
            (
                f"{key} = {first}L"
                if first == last
                else f"{key} >= {first}L AND {key} <= {last}L"
            )
            for first, last in self.bounds
        )
        return F.expr(" OR ".join(tests) or "false")

    def number(self, key: str) -> Column:
        """The number of the last range that starts at or before a key; 0 if there is none."""
        return F.expr(
            " + ".join(f"int({key} >= {first}L)" for first, _ in self.bounds) or "0"
        )

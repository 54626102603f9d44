"""Deterministic k-means over all rows of a DataFrame, independent of its partitioning.

Multiple runs are trained together, so each iteration is a single aggregation that collects only
one row per run and cluster. Initialization uses k-means++ with hashes instead of random numbers,
and coordinates are summed exactly, so the same points always produce the same centroids.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-point resolution: coordinates are summed as integer multiples of this value.
_UNIT = 2**-20


@dataclass(frozen=True)
class KMeans:
    """Clusters rows with a unique ``key`` by ``features``, which should be standardized.

    Training stops when the relative decrease in the best run's cost is within ``tolerance``.
    """

    key: str
    features: Sequence[str]
    clusters: int
    runs: int = 16
    max_iterations: int = 50
    tolerance: float = 2e-3

    def fit(self, points: DataFrame) -> np.ndarray:
        """Return the best run's centroids. Some coincide if there are too few distinct points."""
        # Uninitialized centroids are infinitely far from every point.
        centroids = np.full((self.runs, self.clusters, len(self.features)), np.inf)
        for cluster_id in range(self.clusters):
            centroids[:, cluster_id] = self._far_points(
                points, centroids, draw=cluster_id
            )

        best_cost = np.inf
        for iteration in range(self.max_iterations):
            costs, sizes = self._move_to_means(points, centroids)
            prev_cost = best_cost
            best_cost = costs.min()
            best_run = costs.argmin()
            reseed_runs = np.flatnonzero((sizes == 0).any(axis=1) & (costs > 0))
            if len(reseed_runs):
                new_centroids = self._far_points(
                    points, centroids, draw=self.clusters + iteration
                )
                centroids[reseed_runs, sizes[reseed_runs].argmin(axis=1)] = (
                    new_centroids[reseed_runs]
                )
            if (
                prev_cost - best_cost <= self.tolerance * best_cost
                and best_run not in reseed_runs
            ):
                break
        return centroids[best_run]

    def nearest(self, centroids: np.ndarray) -> Column:
        """Return the zero-based index of each row's nearest centroid, using the lowest on ties."""
        distances = self._distances(centroids[None], run="0")
        return F.array_position(distances, F.array_min(distances)) - 1

    def _far_points(
        self, points: DataFrame, centroids: np.ndarray, draw: int
    ) -> np.ndarray:
        """Sample one point per run, weighted by squared distance to the run's nearest centroid."""
        uniform = f"((xxhash64({self.key}, run, {draw}) >>> 12) + 0.5D) / {2**52}"
        sampling_key = F.expr(f"{'distance' if draw else 1} / -ln({uniform})")
        by_run = (
            self._in_all_runs(points, centroids)
            .withColumn("ticket", sampling_key)
            .groupBy("run")
        )
        samples = np.zeros((self.runs, len(self.features)))
        for run, *point in by_run.agg(
            *(F.max_by(x, "ticket") for x in self.features)
        ).collect():
            samples[run] = point
        return samples

    def _move_to_means(
        self, points: DataFrame, centroids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Update centroids in place to the cluster means; return run costs and cluster sizes."""
        cluster_col = F.expr("array_position(distances, distance) - 1")
        sum_exprs = (
            f"sum(bigint(rint({x} / {_UNIT}D)))" for x in ("distance", *self.features)
        )
        by_cluster = self._in_all_runs(points, centroids).groupBy("run", cluster_col)
        costs = np.zeros(self.runs, np.int64)
        sizes = np.zeros(centroids.shape[:2], np.int64)
        cluster_stats = by_cluster.agg(F.count("*"), *map(F.expr, sum_exprs))
        for run, cluster_id, size, cost, *sums in cluster_stats.collect():
            costs[run] += cost
            centroids[run, cluster_id], sizes[run, cluster_id] = (
                np.multiply(sums, _UNIT / size),
                size,
            )
        return costs, sizes

    def _in_all_runs(self, points: DataFrame, centroids: np.ndarray) -> DataFrame:
        run = f"explode(sequence(0, {self.runs - 1})) AS run"
        return (
            points.selectExpr(self.key, *self.features, run)
            .withColumn("distances", self._distances(centroids, "run"))
            .withColumn("distance", F.array_min("distances"))
        )

    def _distances(self, centroids: np.ndarray, run: str) -> Column:
        """Return squared distances to a run's centroids. Arrays keep generated code reusable."""

        def build_squared_diff(feature: str, coords_by_run: np.ndarray) -> str:
            values = ", ".join(f"double('{value}')" for value in coords_by_run.tolist())
            return f"pow({feature} - array({values})[{run}], 2)"

        by_cluster = centroids.transpose(1, 2, 0)
        distance_exprs = (
            " + ".join(map(build_squared_diff, self.features, centroid))
            for centroid in by_cluster
        )
        return F.array(*map(F.expr, distance_exprs))

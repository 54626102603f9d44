"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and a *tile* pairs one block of each. The
score matrix is never stored or shuffled; every pass recomputes it tile by tile.

Each query tracks a score range known to contain its k-th highest score. A pass bins the scores in
that range, Spark sums the bin counts across tiles, and the bin containing the k-th highest score
becomes the new range. Once every range is a single score, a final pass selects the candidates
above that threshold and fills the remaining slots with tied candidates in ascending id order.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.operators.frames import create_empty_df
from tillhouse.scratch import materialize

BINS = 256
BLOCK_ROWS = 4096

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 64
# Inner products up to this bound are exact in doubles, which multiply much faster than integers.
_MAX_EXACT_DOUBLE_INT = 2**53
# Up to this bound, score range and bin arithmetic fits in 64 bits.
_MAX_SCORE = 2**61


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, infinite or NaN."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    bins: int = BINS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties are
    broken by ascending id, and a query with fewer than k candidates returns all of them. Rows with
    a null id, vector or component are dropped. Shorter or empty vectors are treated as zero-padded.
    Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the
    lexicographically greatest vector. Returns no rows if either input is empty. Raises
    ``OverflowError`` if the vector norms are large enough that scores could exceed 2^61.
    """
    if k < 1 or bins < 2:
        raise ValueError("selection needs a positive k and at least two bins")
    candidates = materialize(_filter_valid_vectors(candidates))
    queries = _filter_valid_vectors(queries).groupBy(F.col("vec_id").alias("query_id"))
    queries = materialize(queries.agg(F.max("vector").alias("vector")))
    (query_count, query_norm), (candidate_count, candidate_norm) = (
        _compute_count_and_max_norm(queries),
        _compute_count_and_max_norm(candidates),
    )
    if not query_count or not candidate_count:
        return create_empty_df(queries.sparkSession, _RESULT_SCHEMA)
    bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if bound > _MAX_SCORE:
        raise OverflowError("inner products of these vectors may not fit 64 bits")

    scorer = _TileScorer(
        np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64, skip_own_id
    )
    num_blocks = (
        math.ceil(query_count / block_rows),
        math.ceil(candidate_count / block_rows),
    )
    # Per-query search state: the top `wanted` scores in [low, low + span) are still needed.
    state = queries.selectExpr("*", f"{-bound}L AS low", f"{k}L AS wanted")
    span = 1 << (2 * bound).bit_length()
    while span > 1:
        bin_width = max(1, span >> (bins.bit_length() - 1))
        schema = "query_id bigint, bin bigint, hits bigint"
        bin_counts = _apply_per_tile(
            state, candidates, num_blocks, scorer.histograms(span, bin_width), schema
        )
        state = materialize(_narrow_score_ranges(state, bin_counts, bin_width))
        span = bin_width

    schema = "query_id bigint, vec_id bigint, score bigint"
    matches = _apply_per_tile(state, candidates, num_blocks, scorer.winners(), schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _compute_count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    """Return the vector count and the maximum L2 norm."""
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return tuple(vectors.selectExpr("count(*)", f"sqrt(max({squared_norm}))").first())


def _apply_per_tile(
    state: DataFrame,
    candidates: DataFrame,
    num_blocks: tuple[int, int],
    func: Callable,
    schema: str,
) -> DataFrame:
    num_query_blocks, num_candidate_blocks = num_blocks
    tiled_queries = state.selectExpr(
        "*",
        f"int(pmod(xxhash64(query_id), {num_query_blocks})) AS query_block",
        f"explode(sequence(0, {num_candidate_blocks - 1})) AS candidate_block",
    )
    tiled_candidates = candidates.selectExpr(
        "*",
        f"explode(sequence(0, {num_query_blocks - 1})) AS query_block",
        f"int(pmod(xxhash64(vec_id), {num_candidate_blocks})) AS candidate_block",
    )
    keys = ("query_block", "candidate_block")
    return (
        tiled_queries.groupBy(*keys)
        .cogroup(tiled_candidates.groupBy(*keys))
        .applyInArrow(func, schema)
    )


def _narrow_score_ranges(
    state: DataFrame, bin_counts: DataFrame, bin_width: int
) -> DataFrame:
    """Narrow each range to the k-th score's bin, or the lowest non-empty bin if fewer than k."""
    histogram = bin_counts.groupBy("query_id", "bin").agg(F.sum("hits").alias("hits"))
    window = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    cumulative = histogram.withColumn(
        "better", F.sum("hits").over(window) - F.col("hits")
    )
    joined = cumulative.join(state.select("query_id", "wanted"), "query_id")
    eligible_bins = joined.filter("better < wanted").groupBy("query_id")
    cutoff_bins = eligible_bins.agg(
        F.min("bin").alias("bin"), F.max("better").alias("won")
    )
    return state.join(cutoff_bins, "query_id").selectExpr(
        "query_id",
        "vector",
        f"low + bin * {bin_width}L AS low",
        "wanted - won AS wanted",
    )


class _TileScorer:
    """Builds the per-tile Arrow functions for the histogram and final selection passes."""

    def __init__(self, number_type: type, skip_own_id: bool):
        self.number_type = number_type
        self.skip_own_id = skip_own_id

    def histograms(
        self, span: int, bin_width: int
    ) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def compute_bin_counts(state: pa.Table, candidates: pa.Table) -> pa.Table:
            chunks = []
            for query_ids, low, remaining_k, _, scores in self._scores(
                state, candidates
            ):
                # The first and last bins collect the scores below and above the range.
                bin_indices = np.clip(scores - low, -1, span) // bin_width + 1
                num_bins = span // bin_width + 2
                bin_indices += np.arange(len(query_ids))[:, None] * num_bins
                counts = np.bincount(
                    bin_indices.ravel(), minlength=len(query_ids) * num_bins
                )
                counts = counts.reshape(-1, num_bins)[:, 1:-1]
                # A bin cannot contain the k-th score if this tile alone has enough higher scores.
                counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
                rows, bins = np.nonzero((counts > 0) & (counts_above < remaining_k))
                chunks.append((query_ids[rows], bins, counts[rows, bins]))
            return _build_arrow_table(chunks, ["query_id", "bin", "hits"])

        return compute_bin_counts

    def winners(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def select_top_candidates(state: pa.Table, candidates: pa.Table) -> pa.Table:
            chunks = []
            for query_ids, cutoff, remaining_k, vec_ids, scores in self._scores(
                state, candidates
            ):
                tied = scores == cutoff
                selected_ties = tied & (
                    tied.cumsum(axis=1, dtype=np.int32) <= remaining_k
                )
                rows, columns = np.nonzero((scores > cutoff) | selected_ties)
                chunks.append(
                    (query_ids[rows], vec_ids[columns], scores[rows, columns])
                )
            return _build_arrow_table(chunks, ["query_id", "vec_id", "score"])

        return select_top_candidates

    def _scores(self, state: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
        """Score queries in batches against the candidates, sorted by id."""
        if not state.num_rows or not candidates.num_rows:
            return
        candidates = candidates.sort_by("vec_id")
        vec_ids = candidates["vec_id"].to_numpy()
        query_matrix = self._matrix(state)
        candidate_matrix = self._matrix(candidates)
        dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
        query_ids, low, remaining_k = (
            state[name].to_numpy() for name in ("query_id", "low", "wanted")
        )
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            scores = (query_matrix[batch, :dim] @ candidate_matrix[:, :dim].T).astype(
                np.int64
            )
            if self.skip_own_id:
                scores[query_ids[batch, None] == vec_ids] = -2 * _MAX_SCORE
            yield query_ids[batch], low[batch, None], remaining_k[
                batch, None
            ], vec_ids, scores

    def _matrix(self, table: pa.Table) -> np.ndarray:
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max()), self.number_type)
        row_starts = lengths_to_offsets(np.full(len(lengths), matrix.shape[1]))[:-1]
        matrix.ravel()[
            concat_ranges(row_starts, lengths)
        ] = vectors.flatten().to_numpy()
        return matrix


def _build_arrow_table(chunks: list[tuple], names: list[str]) -> pa.Table:
    columns = np.concatenate([np.zeros((len(names), 0), np.int64), *chunks], axis=1)
    return pa.table(list(columns), names)

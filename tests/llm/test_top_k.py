"""Test histogram-based top-k selection against brute-force scoring and sorting."""

import math
import random

import duckdb
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries, sql
from tillhouse.llm.top_k import quantize, top_k_by_inner_product
from tillhouse.operators.frames import create_local_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(query_rows, candidate_rows, k, skip_own_id=True):
    def drop_null_rows(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    for query_id, query in dict(drop_null_rows(query_rows)).items():
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in drop_null_rows(candidate_rows)
            if vec_id != query_id or not skip_own_id
        )
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("k", "largest", "bins"), [(5, 3, 4), (500, 3, 256), (3, 2**28, 2**16)]
)
def test_ties_and_edge_case_vectors_across_many_tiles(spark, k, largest, bins):
    rng = random.Random(k)
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(120)]
    vectors += [[largest] * 4] * 60 + [None, [1, None], [], [0] * 4, [2], [1] * 6]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**20), len(vectors)), vectors))
    rows += [rows[0], rows[130], (None, [1] * 4)]
    query_rows = rows[::5] + rows[-9:]
    input_dfs = (
        with_conflicting_columns(create_local_df(spark, data, VECTORS_SCHEMA))
        for data in (query_rows, rows)
    )
    actual_df = top_k_by_inner_product(*input_dfs, k, bins=bins, block_rows=32)
    assert_same_rows(actual_df, reference_top_k(query_rows, rows, k))


@pytest.mark.parametrize("skip_own_id", [True, False])
@pytest.mark.parametrize("rows", [[], [(1, [0])], [(1, [-2])]])
def test_empty_and_single_vector_tables(spark, rows, skip_own_id):
    vectors = create_local_df(spark, rows, VECTORS_SCHEMA)
    actual_df = top_k_by_inner_product(vectors, vectors, 3, skip_own_id)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(actual_df, reference_top_k(rows, rows, 3, skip_own_id))


def test_raises_when_scores_could_overflow(spark):
    vectors = create_local_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(OverflowError):
        top_k_by_inner_product(vectors, vectors, 1)


def test_quantize_returns_null_for_vectors_with_null_or_non_finite_components(spark):
    rows = [[0.5, -0.01], [], None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    vectors = create_local_df(spark, [(row,) for row in rows], "embedding array<float>")
    actual = [
        vector for (vector,) in vectors.select(quantize("embedding", 64)).collect()
    ]
    assert actual == [[32, -1], [], None, None, None, None, None]


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.execute(sql.NEAREST_EMBEDDINGS).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, str(data_dir)), expected)

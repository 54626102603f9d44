"""Test numbering, merging, grouping and constraint checks against plain Python references."""

import random
import re
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_tuples
from tillhouse.errors import MissingColumnsError
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import missing_parents, repeated_keys
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.key_ranges import MAX_RANGES, KeyRanges
from tillhouse.operators.merge import insert_missing, upsert
from tillhouse.operators.numbering import with_consecutive_keys, with_running_total
from tillhouse.schema import DIM_PRODUCT
from tillhouse.session import scoped_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs exercise the cross-partition logic."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_consecutive_keys_follow_sort_order(spark, size):
    values = random.Random(size).choices([None, -(2**62), *range(40)], k=size)
    df = create_local_df(spark, [(value,) for value in values], "value bigint")
    sorted_values = sorted(values, key=lambda value: (value is not None, value or 0))
    keyed_df = with_consecutive_keys(
        df, "key", ["value"], after=spark.range(0, 2**40 + 1, 2**39)
    )
    assert_same_rows(keyed_df, enumerate(sorted_values, 2**40 + 1))


def test_unordered_keys_have_no_gaps_across_empty_partitions(spark):
    df = spark.range(0, 100, 1, 10).filter("id < 15 OR id > 70")
    keys = with_consecutive_keys(df, "key").select("key")
    assert sorted(collect_tuples(keys)) == [(key,) for key in range(1, 45)]


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(2)
    amounts = [(n, Decimal(rng.randrange(-5, 30)) / 4) for n in range(300)]
    df = create_local_df(spark, amounts, "id int, amount decimal(28,2)")
    ranked = sorted(amounts, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in ranked))
    expected = [(*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(ranked)]
    assert_same_rows(
        with_running_total(df, "amount", [F.desc("amount"), "id"]), expected
    )


def test_upsert_overwrites_with_nulls_preserves_keys_and_is_idempotent(spark):
    rows = [(7, 1, "old"), (3, 1, "twin"), (9, 2, "gone")]
    target_df = create_local_df(spark, rows, "key long, id long, name string")
    source_df = create_local_df(
        spark, [(1, None), (5, "b"), (4, "a")], "id long, name string"
    )
    merged_df = upsert(target_df, source_df, "id", "key")
    expected = [(7, 1, None), (3, 1, None), (9, 2, "gone"), (10, 4, "a"), (11, 5, "b")]
    assert_same_rows(merged_df, expected)
    assert_same_rows(upsert(merged_df, source_df, "id", "key"), merged_df)


def test_insert_missing_treats_empty_string_as_null_and_is_idempotent(spark):
    target_df = create_local_df(spark, [(4, "", "x")], "key long, a string, b string")
    pairs = [(None, "x"), ("", ""), (None, None), ("a", "x"), ("B", "")]
    source_df = create_local_df(spark, pairs, "a string, b string")
    merged_df = insert_missing(target_df, source_df, ["a", "b"], "key")
    assert_same_rows(
        merged_df, [(4, "", "x"), (5, None, None), (6, "B", None), (7, "a", "x")]
    )
    assert_same_rows(insert_missing(merged_df, source_df, ["a", "b"], "key"), merged_df)


def test_connected_components_of_chain_star_and_triangle_graphs(spark):
    nodes = random.Random(3).sample(range(-(2**61), 2**61), 1600)
    chain, star = nodes[:1000], nodes[1000:1300]
    triangles = [nodes[start : start + 3] for start in range(1300, 1600, 3)]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [
        pair for a, b, c in triangles for pair in ((a, b), (b, c), (c, a), (b, a))
    ]
    labels = connected_components(
        create_local_df(spark, edges, "source long, target long")
    )
    actual = (
        labels.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_same_rows(actual, [(sorted(group),) for group in (chain, star, *triangles)])
    size_estimate = labels._jdf.queryExecution().optimizedPlan().stats().simpleString()
    assert not re.search(
        r"E\+\d{3}", size_estimate
    ), "estimates compound from pass to pass"


def test_null_keys_count_as_duplicates_but_not_orphans(spark):
    df = create_local_df(spark, [(None,), (None,), (1,), (2,), (2,)], "id long")
    assert_same_rows(repeated_keys(df, ["id"]), [(None, 2), (2, 2)])
    assert_same_rows(missing_parents(df, spark.range(2)), [(2, 2)])


def test_conform_selects_columns_by_name_and_fills_defaults(spark):
    df = spark.sql(
        """SELECT 'dropped' AS note, '2.5' AS current_price, NULL AS category,
                  'Clip' AS product_name, 8 AS product_id_source, 1 AS product_key"""
    )
    assert collect_tuples(DIM_PRODUCT.conform(df)) == [
        (1, 8, "Clip", None, Decimal("2.50"), True)
    ]
    with pytest.raises(MissingColumnsError, match="category"):
        DIM_PRODUCT.conform(df.drop("category"))


@pytest.mark.parametrize(
    ("keys", "bounds"),
    [
        ([None], ()),
        (
            [3, None, *range(5000, 6000), 2**63 - 1],
            ((3, 3), (5000, 5999), (2**63 - 1, 2**63 - 1)),
        ),
        ([-(2**63), *[7] * 50, 8], ((-(2**63), -(2**63)), (7, 8))),
        ([n**5 for n in range(-300, 300)] + [0] * 2000, None),
    ],
)
def test_key_ranges_cover_all_keys_and_isolate_outliers(spark, keys, bounds):
    df = create_local_df(spark, [(key,) for key in keys], "id bigint")
    ranges = KeyRanges.around(df, "id")
    assert df.filter(ranges.hold("id")).count() == len(keys) - keys.count(None)
    assert (
        len(ranges.bounds) == MAX_RANGES if bounds is None else ranges.bounds == bounds
    )

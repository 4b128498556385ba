"""Test that skew-aware operators match brute-force results and split hot keys across partitions."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallylake.operators import ordered
from tallylake.operators.components import find_component_roots
from tallylake.operators.joins import (
    as_of_join,
    flag_possible_matches,
    lookup_join,
    tiled_join,
)
from tallylake.operators.quantiles import exact_quantiles, filter_iqr
from tallylake.operators.sampling import stratified_sample
from tallylake.operators.skew import find_hot_keys
from tests import plain
from tests.support import assert_same_rows, collect_rows, settings, table


def generate_skewed_keys(rng, count):
    """Generate keys where about a third are 1, a sixth are null, and the rest are infrequent."""
    return [
        rng.choice([1, 1, None, *rng.choices(range(2, 60), k=3)]) for _ in range(count)
    ]


def get_max_partition_size(df):
    return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())


def test_find_hot_keys_flags_only_keys_above_skew_threshold(spark, as_if_large):
    df = table(
        spark,
        "k bigint",
        [(key,) for key in generate_skewed_keys(random.Random(0), 900)],
    )
    hot_keys = find_hot_keys(df, ["k"])
    assert set(collect_rows(df.filter(hot_keys.include(["k"])))) == {(1,), (None,)}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, at_either_size, how):
    df = table(
        spark, "n int, k bigint", enumerate(generate_skewed_keys(random.Random(1), 300))
    )
    dim_df = table(
        spark, "k int, name string", [(k, str(k)) for k in (None, *range(1, 40))]
    )
    assert_same_rows(
        lookup_join(df, dim_df, ["k"], how), collect_rows(df.join(dim_df, "k", how))
    )


def test_lookup_join_distributes_identical_rows(spark, as_if_large):
    df = spark.range(6_400, numPartitions=32).select((F.col("id") * 0).alias("k"))
    joined_df = lookup_join(
        df, table(spark, "k bigint, v int", [(0, 7)]), ["k"], "inner"
    )
    assert joined_df.count() == 6_400
    assert get_max_partition_size(joined_df) <= 6_400 / 3


def test_lookup_join_distributes_hot_key_from_single_partition(spark, as_if_large):
    df = spark.range(6_400, numPartitions=1).withColumn("k", F.col("id") * 0)
    joined_df = lookup_join(
        df, table(spark, "k bigint, v int", [(0, 7)]), ["k"], "inner"
    )
    assert get_max_partition_size(joined_df) <= 6_400 / 3


def test_tiled_join_matches_native_join_and_limits_skew(spark, as_if_large):
    rng = random.Random(2)
    left_df = table(spark, "a int, k int", enumerate(generate_skewed_keys(rng, 200)))
    right_df = table(spark, "b int, k int", enumerate(generate_skewed_keys(rng, 120)))
    joined_df = tiled_join(left_df, right_df, ["k"], tile_rows=5)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "k")))
    assert get_max_partition_size(joined_df) <= joined_df.count() / 3


@pytest.mark.parametrize("by", [["k"], []])
def test_window_columns_match_python_reference(spark, at_either_size, by):
    rng = random.Random(3)
    values = [None, None, None, 1, 2, -5]
    rows = [
        (k, n, rng.choice(values)) for n, k in enumerate(generate_skewed_keys(rng, 400))
    ]
    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0] if by else None].append(row)
    expected = []
    for group in groups.values():
        padded = [None, *[value for _, _, value in group], None]
        for row_number, row in enumerate(group, 1):
            seen = [value for value in padded[: row_number + 1] if value]
            neighbours = padded[row_number - 1], padded[row_number + 1]
            group_sum = sum(filter(None, padded))
            expected.append(
                (*row, row_number, sum(seen), group_sum, [None, *seen][-1], *neighbours)
            )

    result_df = ordered.with_window_columns(
        table(spark, "k int, n int, v int", rows),
        by,
        [F.desc("n")],
        place=ordered.row_number(),
        so_far=ordered.running_sum("v"),
        whole=ordered.group_sum("v"),
        known=ordered.forward_fill("v"),
        before=ordered.lag("v"),
        after=ordered.lead("v"),
    )
    assert_same_rows(result_df, expected)


def test_row_number_distributes_identical_rows(spark):
    df = spark.range(60_000, numPartitions=32).selectExpr("id * 0 AS k", "id * 0 AS v")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = ordered.with_window_columns(
            df, ["k"], ["v"], place=ordered.row_number()
        )
    assert sorted(collect_rows(numbered_df)) == [(0, 0, n) for n in range(1, 60_001)]
    assert get_max_partition_size(numbered_df) <= 60_000 / 3


def test_as_of_join_uses_effective_version_even_if_value_is_null(spark, at_either_size):
    changes = [
        (1, 10, 1, "lost tie"),
        (1, 10, 2, "first"),
        (1, 20, 0, None),
        (None, 0, 3, "x"),
    ]
    versions_df = table(spark, "k int, since int, seq int, v string", changes)
    events_df = table(
        spark, "k int, t int", [(1, 9), (1, 10), (1, 19), (1, 20), (2, 15), (None, 5)]
    )
    joined_df = as_of_join(events_df, versions_df, "k", "t", "since", "seq")
    assert_same_rows(joined_df, [(1, 10, "first"), (1, 19, "first"), (1, 20, None)])


def test_exact_quantiles_match_python_reference(spark, at_either_size):
    rng = random.Random(4)
    groups = {
        "one": [3.5],
        "equal": [2.0] * 50,
        "signs": [-1e300, -2.5, -1e-300, -0.0, 0.0, 5e-324, 7.0, 1e300],
        "infinite": [-math.inf, 1.0, 2.0, math.inf, math.inf],
        "one bin": [100 + rng.random() / 1e6 for _ in range(300)],
        "wide": [rng.lognormvariate(0, 5) for _ in range(101)],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    expected = [
        (
            name,
            *[
                plain.quantile(values, probability)
                for probability in probabilities.values()
            ],
        )
        for name, values in groups.items()
    ]
    df = table(spark, "g string, v double", [*rows, (None, 1.0)])
    assert sorted(
        collect_rows(exact_quantiles(df, "v", probabilities, ["g"]))
    ) == sorted(expected)


def test_filter_iqr_keeps_only_quartile_value_when_iqr_is_zero(spark, at_either_size):
    df = table(spark, "v double", [(5.0,)] * 4 + [(6.0,), (None,)])
    assert collect_rows(filter_iqr(df, "v")) == [(5.0,)] * 4


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(5).sample(range(-20, 100), 120)
    star = [(1_000, leaf) for leaf in range(900, 1_100)]
    edges_df = table(
        spark, "a bigint, b bigint", [*itertools.pairwise(chain), *star, *star[:9]]
    )
    expected = [(node, -20) for node in range(-19, 100)] + [
        (n, 900) for n in range(901, 1_100)
    ]
    assert_same_rows(find_component_roots(edges_df), expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, at_either_size):
    rows = (
        [("a", n) for n in range(2_000)]
        + [("a", -1)] * 1_001
        + [(None, 1), ("b", None)]
    )

    def sample(input_rows, seed):
        df = table(spark, "g string, v int", input_rows)
        return Counter(
            collect_rows(stratified_sample(df, "g", 10, seed, copy_block=64))
        )

    sample_counts = sample(rows, seed=1)
    stratum_sizes = Counter(
        (group, weight) for group, _, weight in sample_counts.elements()
    )
    assert stratum_sizes == {("a", 3_001 / 301): 301, (None, 1.0): 1, ("b", 1.0): 1}
    assert 70 < sample_counts["a", -1, 3_001 / 301] < 130
    assert sample_counts == sample(rows[::-1], seed=1) != sample(rows, seed=2)


@pytest.mark.parametrize("words", [1, 2**20])
def test_flag_possible_matches_preserves_rows_without_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr("tallylake.operators.joins._SIEVE_WORDS", words)
    values = [None, 5, 5, *range(-500, 500)]
    match_keys = range(-500, 500, 5)
    df = table(spark, "key bigint", [(value,) for value in values])
    keys_df = table(spark, "key int", [(value,) for value in [5, *match_keys]])
    result_rows = collect_rows(flag_possible_matches(df, keys_df, "key", "flag"))
    assert Counter(key for key, _ in result_rows) == Counter(values)
    flagged = {key for key, flag in result_rows if flag}
    assert flagged >= set(match_keys) and (
        words == 1 or len(flagged) < 1.1 * len(match_keys)
    )

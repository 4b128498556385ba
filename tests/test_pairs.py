"""Tests that pairwise reports match brute-force results and prune non-matching candidates."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallylake.operators.star import as_facts
from tallylake.reports.baskets import product_affinities
from tallylake.reports.identity import similar_names
from tests.support import assert_same_rows, at, table

NOON = at("2024-01-01 12:00")
PURCHASE_SCHEMA = (
    "id_client bigint, date_achat timestamp_ntz, produit string, montant double"
)


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@pytest.mark.parametrize("crowded_above", [3, 12, 1_000])
def test_product_affinities_match_brute_force(spark, crowded_above):
    rng, baskets = random.Random(0), defaultdict(set)
    for _ in range(400):
        baskets[rng.randint(2, 40), rng.choice([0, 1, 100])].add(
            f"p{rng.randint(0, 30)}"
        )
    baskets[1, 0] = {f"p{n}" for n in range(25)}
    baskets[1, 1] = {f"p{n}" for n in range(20, 40)}

    support = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        p for b in baskets.values() for p in itertools.combinations(sorted(b), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count * len(baskets) / support[a] / support[b],
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    rows = [
        (key, NOON + timedelta(day), p, 1.0)
        for (key, day), b in baskets.items()
        for p in b
    ]
    facts = as_facts(table(spark, PURCHASE_SCHEMA, rows * 2))
    assert_same_rows(product_affinities(facts, crowded_above), expected)


def test_product_affinities_avoid_pair_explosion_for_large_basket(spark):
    size = 200_000
    product = F.format_string("p%06d", "id")
    large_basket_df = spark.range(size).select(
        F.lit(-1), F.lit(str(NOON)), product, F.lit(1.0)
    )
    single_item_df = spark.range(size).select(
        "id", F.lit(str(NOON)), product, F.lit(1.0)
    )
    df = (
        table(spark, PURCHASE_SCHEMA, [(0, NOON, "p000007", 1.0)])
        .union(large_basket_df)
        .union(single_item_df)
    )
    expected = [("p000000", "p000007", 2, 2, 3, 2 * (size + 1) / 6)]
    assert_same_rows(product_affinities(as_facts(df)), expected)


def test_similar_names_match_brute_force(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("aé😀", k=rng.randint(1, 4))) for _ in range(40)]
    long_name = "".join(rng.choices("abc", k=128))
    for position in (0, 63, 64, 127, 128):
        prefix = long_name[:position]
        suffix = long_name[position:]
        names += [prefix + "x" + suffix, prefix + "x" + suffix[1:], prefix + suffix[1:]]
    expected = [
        (a, b, "X", distance)
        for (a, name_a), (b, name_b) in itertools.combinations(enumerate(names), 2)
        if (distance := edit_distance(name_a, name_b)) <= 1
    ]
    customers = [(key, name, "X") for key, name in enumerate(names)] + [
        (-1, names[0], "x")
    ]
    df = table(spark, "id_client bigint, nom string, pays string", customers)
    assert_same_rows(similar_names(df), expected)

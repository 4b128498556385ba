"""Tests that sketch and sample estimates stay within their error bounds."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from tallylake.jobs import analytics, quality
from tests.support import query_view, collect_rows, get_reference_rows


def is_near_quantile(estimate, values, quantile, error):
    sorted_values, size = sorted(values), len(values)
    low = math.floor((quantile - error) * size)
    high = math.ceil((quantile + error) * size) + 1
    return (
        sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, size) - 1]
    )


def assert_counts_are_near(estimated_df, exact_rows):
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    estimates = {row[:-1]: row[-1] for row in collect_rows(estimated_df)}
    assert set(estimates) == {row[:-1] for row in exact_rows}
    for *key, count in exact_rows:
        assert abs(estimates[tuple(key)] - count) <= max(2, 0.05 * count)


def test_approx_iqr_fences_are_within_tolerance(spark, data_dir):
    amounts = [
        amount for (amount,) in query_view(data_dir, "usable_achats", "SELECT montant")
    ]
    [(count, q1, q3, lower, upper, outliers)] = collect_rows(
        quality.approx_iqr_fences(spark, data_dir)
    )
    assert (count, outliers) == (
        len(amounts),
        sum(not lower <= a <= upper for a in amounts),
    )
    if amounts:
        assert is_near_quantile(q1, amounts, 0.25, 0.001)
        assert is_near_quantile(q3, amounts, 0.75, 0.001)
        assert (lower, upper) == pytest.approx((4 * q1 - 3 * q3, 4 * q3 - 3 * q1))
    else:
        assert {q1, q3, lower, upper} == {None}


def test_approx_product_quantiles_are_within_tolerance(spark, data_dir):
    query = "SELECT produit, list(montant) WHERE produit || montant IS NOT NULL GROUP BY produit"
    amounts = dict(query_view(data_dir, "facts", query))
    rows = collect_rows(analytics.approx_product_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (name, len(values)) for name, values in amounts.items()
    }
    for product, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert is_near_quantile(estimate, amounts[product], quantile, 0.005)


def test_approx_unique_customers_are_within_tolerance(spark, data_dir):
    query = """
        SELECT year_month, pays, count(*), count(DISTINCT id_client) WHERE pays IS NOT NULL
        GROUP BY CUBE (year_month, pays) HAVING count(*) > 0
    """
    exact_rows = query_view(data_dir, "dated_purchases", query)
    assert_counts_are_near(
        analytics.approx_unique_customers(spark, data_dir), exact_rows
    )


def test_approx_rolling_active_customers_are_within_tolerance(spark, data_dir):
    days = query_view(
        data_dir, "dated_purchases", "SELECT date, list(id_client) GROUP BY date"
    )
    exact_rows = []
    for window_end, _ in days:
        window = [
            key
            for day, keys in days
            if 0 <= (window_end - day).days < 30
            for key in keys
        ]
        exact_rows.append((window_end, len(window), len(set(window))))
    assert_counts_are_near(
        analytics.approx_rolling_active_customers(spark, data_dir), exact_rows
    )


def test_stratified_sample_represents_every_country(spark, data_dir):
    facts = defaultdict(list)
    samples = defaultdict(list)
    for *fact, _ in get_reference_rows(data_dir, "gold_fact_purchases"):
        facts[fact[5]].append(tuple(fact))
    for row in collect_rows(analytics.sample_purchases_by_country(spark, data_dir)):
        samples[row[5]].append(row)

    assert set(samples) == set(facts)
    for country, sample in samples.items():
        size = len(facts[country])
        amounts = [fact[3] or 0 for fact in facts[country]]
        assert len(sample) == math.ceil(size / 20)
        assert {row[6] for row in sample} == {size / len(sample)}
        assert Counter(row[:6] for row in sample) <= Counter(facts[country])
        if len(sample) >= 30:
            error = sum((row[3] or 0) * row[6] for row in sample) - sum(amounts)
            assert abs(error) <= 6 * size * statistics.pstdev(amounts) / math.sqrt(
                len(sample)
            )

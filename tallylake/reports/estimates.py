"""Approximate quantiles and distinct counts using bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.columns import explode_with_subtotal
from tallylake.functions.times import truncate_to_month, year_month
from tallylake.operators.rows import drop_missing
from tallylake.reports.customers import dated_purchases

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Each HyperLogLog (HLL) sketch has 2**14 registers, for a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14


def product_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of the purchase amount for each product."""
    estimates = F.percentile_approx(
        "montant", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        drop_missing(facts, ["produit", "montant"])
        .groupBy("produit")
        .agg(
            F.count("*").alias("amounts"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def customer_sketches(facts: DataFrame) -> DataFrame:
    """Compute the purchase count and a mergeable HLL sketch of customers per month and country."""
    return (
        drop_missing(dated_purchases(facts), ["pays"])
        .groupBy(truncate_to_month("date").alias("month"), "pays")
        .agg(*_purchases_and_sketch())
        .select(year_month("month").alias("year_month"), "pays", "purchases", "sketch")
    )


def customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and country, with subtotals and a grand total.

    A null month or country marks a total over that dimension.
    """
    return (
        sketches.withColumn("year_month", explode_with_subtotal("year_month"))
        .withColumn("pays", explode_with_subtotal("pays"))
        .groupBy("year_month", "pays")
        .agg(
            F.sum("purchases").alias("purchases"), _merged_estimate().alias("customers")
        )
    )


def rolling_active_customers(facts: DataFrame, window_days: int = 30) -> DataFrame:
    """Count purchases and estimate distinct customers over a trailing window of `window_days`.

    Returns one row per day with sales. Facts are pre-aggregated into daily sketches, so only the
    sketches are replicated across windows.
    """
    daily_sketches = (
        dated_purchases(facts).groupBy("date").agg(*_purchases_and_sketch())
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.sum("purchases").alias("purchases"),
            _merged_estimate().alias("active_customers"),
            F.min("age").alias("days_since_sale"),
        )
        .filter(F.col("days_since_sale") == 0)
        .drop("days_since_sale")
    )


def _purchases_and_sketch() -> list[Column]:
    sketch = F.hll_sketch_agg("id_client", SKETCH_BITS)
    return [F.count("*").alias("purchases"), sketch.alias("sketch")]


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))

"""Reconciliation of the serving layer's revenue aggregates against its purchase facts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import finite_or_null, or_zero
from tallylake.functions.times import truncate_to_day, year_month
from tallylake.plans.publish import get_current_facts, get_write_order_columns

CHECKED_COLLECTIONS = (
    "agg_daily",
    "agg_monthly",
    "revenue_by_country",
    "stats_by_product",
)

_REVENUE_TOLERANCE = 0.005
_GROUP_KEY = ["collection_name", "label"]


def reconcile(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Compare served and fact revenue per day, month, country and product, and add a `status`.

    `collections` must contain `fact_purchases` and the `CHECKED_COLLECTIONS`. Both sides are
    deduplicated to the latest document.
    """
    facts = get_current_facts(collections["fact_purchases"])
    group_keys = F.array(
        *[F.struct(*_group_key_columns(name)) for name in CHECKED_COLLECTIONS]
    )
    fact_totals = (
        facts.withColumn("year_month", year_month("date"))
        .select("montant", F.inline(group_keys))
        .groupBy(*_GROUP_KEY)
        .agg(F.count("*").alias("purchases"), F.sum("montant").alias("fact_revenue"))
    )
    served_totals = reduce(
        DataFrame.union,
        [_aggregate_served_revenue(n, collections[n]) for n in CHECKED_COLLECTIONS],
    )
    status = (
        F.when(F.col("documents").isNull(), "not_served")
        .when(F.col("purchases").isNull(), "no_facts")
        .when(
            F.abs(F.col("served_revenue") - or_zero("fact_revenue"))
            < _REVENUE_TOLERANCE,
            "match",
        )
        .otherwise("differs")
    )
    return (
        served_totals.join(fact_totals, _GROUP_KEY, "full_outer")
        .filter(F.col("label").isNotNull())
        .select(
            *_GROUP_KEY,
            or_zero("documents").alias("documents"),
            or_zero("purchases").alias("purchases"),
            "served_revenue",
            or_zero("fact_revenue").alias("fact_revenue"),
            status.alias("status"),
        )
    )


def _aggregate_served_revenue(collection: str, documents: DataFrame) -> DataFrame:
    latest_revenue = F.max_by(
        finite_or_null("revenue"), F.struct(*get_write_order_columns(documents))
    )
    return documents.groupBy(*_group_key_columns(collection)).agg(
        F.count("*").alias("documents"), latest_revenue.alias("served_revenue")
    )


def _group_key_columns(collection: str) -> list[Column]:
    labels = [
        truncate_to_day("date").cast("string"),
        F.col("year_month"),
        F.col("pays"),
        F.col("produit"),
    ]
    label = labels[CHECKED_COLLECTIONS.index(collection)]
    return [F.lit(collection).alias("collection_name"), label.alias("label")]

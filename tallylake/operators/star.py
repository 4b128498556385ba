"""The star schema: two dimensions, the purchase fact table and five aggregates.

Facts with a null date, country or product count in the KPIs but are excluded from the aggregate
table for that column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import (
    finite_or_null,
    growth_rate,
    sum_revenue,
    sum_or_zero,
    count_transactions,
)
from tallylake.functions.times import date_parts, truncate_to_day, year_month
from tallylake.operators.joins import lookup_join
from tallylake.operators.keyed import get_tie_break_columns, first_per_key
from tallylake.operators.ordered import lag_previous
from tallylake.operators.quantiles import exact_quantiles
from tallylake.operators.rows import drop_missing
from tallylake.schemas import ACHAT_COLUMNS, CLIENT_ATTRIBUTES


def dim_client(clients: DataFrame, *attributes: str) -> DataFrame:
    """Build the customer dimension from each customer's first row, including null attributes.

    Pass only the required `attributes` to prune the others from the scan and the shuffle.
    """
    attributes = attributes or CLIENT_ATTRIBUTES
    order_by = get_tie_break_columns(clients)
    projected = clients.select(*dict.fromkeys(["id_client", *attributes, *order_by]))
    deduplicated = first_per_key(
        drop_missing(projected, ["id_client"]), ["id_client"], order_by
    )
    return deduplicated.select("id_client", *attributes)


def dim_date(achats: DataFrame, time: str = "date_achat") -> DataFrame:
    """Build the date dimension: one row per purchase date, with its calendar attributes."""
    dates = (
        drop_missing(achats, [time])
        .select(truncate_to_day(time).alias("date"))
        .distinct()
    )
    return dates.select("date", *date_parts("date"))


def as_facts(achats: DataFrame) -> DataFrame:
    """Convert typed purchases to facts by nulling non-finite amounts and adding a `date` column."""
    return achats.withColumns(
        {"montant": finite_or_null("montant"), "date": truncate_to_day("date_achat")}
    )


def with_country(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each row's `pays` from the customer dimension; null for an unknown customer."""
    return lookup_join(rows, customers.select("id_client", "pays"), ["id_client"])


def fact_purchases(achats: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the fact table by enriching each purchase with its date and customer's country."""
    return with_country(as_facts(achats), customers).select(
        *ACHAT_COLUMNS, "pays", "date"
    )


def kpis(facts: DataFrame) -> DataFrame:
    """Return one row with total revenue, fact count and mean amount (zeros for empty input)."""
    row_count = F.count("*")
    return facts.agg(
        sum_or_zero("montant").alias("total_revenue"),
        row_count.alias("total_transactions"),
        F.when(row_count == 0, 0.0)
        .otherwise(F.avg("montant"))
        .alias("avg_order_value"),
    )


def agg_daily(facts: DataFrame) -> DataFrame:
    """Compute transaction count, revenue and average ticket per day."""
    return (
        drop_missing(facts, ["date"])
        .groupBy("date")
        .agg(count_transactions(), sum_revenue(), F.avg("montant").alias("avg_ticket"))
    )


def day_country_sums(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts by day and country, keeping null keys, for all non-product rollups."""
    return facts.groupBy("date", "pays").agg(*additive_sums())


def additive_sums() -> list[Column]:
    """Return the additive measures `rows`, `transactions`, `amounts` and `revenue`."""
    row_count = F.count("*").alias("rows")
    amount_count = F.count("montant").alias("amounts")
    return [row_count, count_transactions(), amount_count, sum_revenue()]


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """Compute `kpis` from `additive_sums` pre-aggregated at any grain."""
    mean = F.try_divide(F.sum("revenue"), F.sum("amounts"))
    return sums.agg(
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("rows").alias("total_transactions"),
        F.when(sum_or_zero("rows") == 0, 0.0).otherwise(mean).alias("avg_order_value"),
    )


def roll_up_sums(sums: DataFrame, column: str) -> DataFrame:
    """Roll up `additive_sums` by `column` into transaction count, revenue and average ticket."""
    return (
        drop_missing(sums, [column])
        .groupBy(column)
        .agg(
            sum_or_zero("transactions").alias("transactions"),
            sum_revenue("revenue"),
            F.try_divide(F.sum("revenue"), F.sum("amounts")).alias("avg_ticket"),
        )
    )


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Roll up daily revenue by `year_month`."""
    return daily.groupBy(year_month("date").alias("year_month")).agg(
        sum_revenue("revenue")
    )


def agg_monthly(daily: DataFrame) -> DataFrame:
    """Compute monthly revenue and its growth, as a fraction, over the previous month with sales."""
    monthly = lag_previous(monthly_revenue(daily), "revenue", "year_month")
    return monthly.withColumn("pct_change", growth_rate("revenue", "revenue_prev"))


def revenue_by_country(
    facts: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Compute revenue and transaction count per country.

    Pass `customers` if the facts have no country column. Facts are then pre-aggregated by
    customer, so the join shuffles one row per customer instead of one per purchase.
    """
    if customers is None:
        return (
            drop_missing(facts, ["pays"])
            .groupBy("pays")
            .agg(sum_revenue(), count_transactions())
        )
    customer_totals = facts.groupBy("id_client").agg(
        sum_revenue(), count_transactions()
    )
    return (
        customer_totals.join(drop_missing(customers, ["pays"]), "id_client")
        .groupBy("pays")
        .agg(sum_revenue("revenue"), sum_or_zero("transactions").alias("transactions"))
    )


def revenue_by_product(facts: DataFrame) -> DataFrame:
    """Compute revenue per product, for callers that do not need the other statistics."""
    return drop_missing(facts, ["produit"]).groupBy("produit").agg(sum_revenue())


def stats_by_product(facts: DataFrame) -> DataFrame:
    """Compute count, revenue, mean, exact median and sample standard deviation per product."""
    stats = (
        drop_missing(facts, ["produit"])
        .groupBy("produit")
        .agg(
            count_transactions().alias("count"),
            sum_revenue(),
            F.avg("montant").alias("mean"),
            F.stddev_samp("montant").alias("std"),
        )
    )
    medians = exact_quantiles(facts, "montant", {"median": 0.5}, ["produit"])
    return stats.join(medians, "produit", "left").select(
        "produit", "count", "revenue", "mean", "median", "std"
    )

"""Revenue over time, by country and by product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.amounts import (
    growth_rate,
    sum_revenue,
    round_to_cents,
    sum_or_zero,
    count_transactions,
)
from tallylake.functions.columns import explode_with_subtotal
from tallylake.functions.times import (
    day_literal,
    iso_week,
    iso_year,
    truncate_to_month,
    truncate_to_week,
    year_month,
)
from tallylake.operators.joins import as_of_join
from tallylake.operators.ordered import lag_previous
from tallylake.operators.rows import drop_missing
from tallylake.reports.dashboard import revenue_desc_order
from tallylake.reports.outliers import plausible_amounts
from tallylake.schemas import SEQ

# 52 weeks, so that a day is compared with the same weekday.
DAYS_TO_YEAR_AGO = 364


def revenue_by_residence(facts: DataFrame, client_versions: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the customer's recorded country as of the purchase time."""
    facts_with_country = as_of_join(
        facts.select("id_client", "date_achat", "montant"),
        client_versions.select("id_client", "loaded_at", SEQ, "pays"),
        key="id_client",
        time="date_achat",
        valid_from="loaded_at",
        tie_break=SEQ,
    )
    return (
        drop_missing(facts_with_country, ["pays"])
        .groupBy(truncate_to_month("date_achat").alias("month"), "pays")
        .agg(F.count("*").alias("purchases"), sum_revenue())
        .select(year_month("month").alias("year_month"), "pays", "purchases", "revenue")
    )


def sales_cube(facts: DataFrame) -> DataFrame:
    """Cube transactions, revenue and exact distinct customers by month, country and product.

    Null marks a total over that dimension. Each customer has one country, so customer counts are
    additive across countries and only the four grouping sets of month and product need
    customer-level aggregation. Facts are pre-aggregated before being exploded into those sets.
    """
    per_customer = (
        facts.groupBy(
            truncate_to_month("date_achat").alias("month"),
            "pays",
            "produit",
            "id_client",
        )
        .agg(count_transactions(), sum_revenue())
        .withColumn("month", explode_with_subtotal("month"))
        .withColumn("produit", explode_with_subtotal("produit"))
        .groupBy("month", "pays", "produit", "id_client")
        .agg(sum_or_zero("transactions").alias("transactions"), sum_revenue("revenue"))
    )
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("transactions", "revenue", "customers")
    ]
    per_country = (
        per_customer.withColumn(
            "customers", F.col("id_client").isNotNull().cast("bigint")
        )
        .groupBy("month", "pays", "produit")
        .agg(*sum_exprs)
    )
    grand_total_if_empty = facts.sparkSession.range(1).select(
        F.lit(0.0).alias("revenue")
    )
    return (
        per_country.withColumn("pays", explode_with_subtotal("pays"))
        .unionByName(grand_total_if_empty, allowMissingColumns=True)
        .groupBy("month", "pays", "produit")
        .agg(*sum_exprs)
        .withColumn("month", year_month("month"))
        .withColumnRenamed("month", "year_month")
    )


def weekly_growth_by_country(facts: DataFrame) -> DataFrame:
    """Compute each country's revenue per ISO week and growth over its previous week with sales."""
    weekly_revenue = (
        drop_missing(facts, ["pays", "date_achat"])
        .groupBy("pays", truncate_to_week("date_achat").alias("week_start"))
        .agg(sum_revenue())
    )
    return lag_previous(weekly_revenue, "revenue", "week_start", ["pays"]).select(
        "pays",
        "week_start",
        iso_year("week_start").alias("iso_year"),
        iso_week("week_start").alias("iso_week"),
        "revenue",
        "revenue_prev",
        growth_rate(round_to_cents("revenue"), round_to_cents("revenue_prev")).alias(
            "pct_change"
        ),
    )


def rolling_revenue(daily: DataFrame) -> DataFrame:
    """Zero-fill missing dates and add the 7-day moving average, YTD and prior-year revenue.

    The windows process one row per day, regardless of the number of purchases.
    """
    date_window = Window.orderBy("date")
    fill_end_date = F.coalesce(F.date_sub(F.lead("date").over(date_window), 1), "date")
    filled_df = (
        daily.select(
            F.col("date").alias("sold_on"), "revenue", fill_end_date.alias("until")
        )
        .withColumn(
            "day_no",
            F.explode(F.sequence(F.unix_date("sold_on"), F.unix_date("until"))),
        )
        .withColumn("date", F.date_from_unix_date("day_no"))
    )
    revenue_or_zero = F.when(
        F.col("date") == F.col("sold_on"), F.col("revenue")
    ).otherwise(0.0)
    ytd_window = Window.partitionBy(F.year("date")).orderBy("date")
    return filled_df.select("date", revenue_or_zero.alias("revenue")).withColumns(
        {
            "avg_7d": F.avg("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
            "revenue_year_ago": F.lag("revenue", DAYS_TO_YEAR_AGO).over(date_window),
        }
    )


def best_products_by_country_month(facts: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` products by revenue for each country and month."""
    rank_window = Window.partitionBy("pays", "month").orderBy(
        *revenue_desc_order("produit")
    )
    return (
        drop_missing(facts, ["pays", "date_achat", "produit"])
        .groupBy("pays", truncate_to_month("date_achat").alias("month"), "produit")
        .agg(sum_revenue(), count_transactions())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .withColumn("year_month", year_month("month"))
        .select("pays", "year_month", "place", "produit", "revenue", "transactions")
    )


def price_trends(facts: DataFrame, origin: date) -> DataFrame:
    """Fit a least-squares regression of amount on days since `origin` for each product."""
    days_since_origin = F.datediff("date", day_literal(origin))
    # Merging partial aggregates can give single-day data a tiny nonzero variance.
    has_multiple_days = F.min("date") < F.max("date")
    return (
        drop_missing(plausible_amounts(facts), ["produit", "date_achat"])
        .groupBy("produit")
        .agg(
            F.count("*").alias("amounts"),
            F.when(has_multiple_days, F.regr_slope("montant", days_since_origin)).alias(
                "slope_per_day"
            ),
            F.when(
                has_multiple_days, F.regr_intercept("montant", days_since_origin)
            ).alias("intercept"),
        )
    )

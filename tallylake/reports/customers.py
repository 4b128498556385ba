"""Customer analytics: purchase history, RFM scores, cohort retention and revenue concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import (
    or_zero,
    sum_revenue,
    round_to_cents,
    sum_or_zero,
)
from tallylake.functions.times import (
    month_number,
    truncate_to_month,
    seconds_between,
    year_month,
)
from tallylake.operators.ordered import (
    group_sum,
    with_window_columns,
    row_number,
    lag,
    running_sum,
)
from tallylake.operators.rows import drop_missing
from tallylake.operators.staging import checkpoint, collect_as_literals

MAX_RFM_SCORE = 5


def dated_purchases(facts: DataFrame) -> DataFrame:
    """Return facts that have both a customer ID and a purchase timestamp."""
    return drop_missing(facts, ["id_client", "date_achat"])


def lifetime_summary(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize purchases, revenue, first and last purchase and favourite product per customer.

    Includes all known customers, even those with no purchases.
    """
    product_stats = facts.groupBy("id_client", "produit").agg(
        F.count("*").alias("purchases"),
        sum_revenue(),
        F.min("date_achat").alias("first_purchase"),
        F.max("date_achat").alias("last_purchase"),
    )
    sort_key = F.when(
        F.col("produit").isNotNull(), F.struct(-F.col("purchases"), "produit")
    )
    customer_stats = product_stats.groupBy("id_client").agg(
        F.sum("purchases").alias("purchases"),
        sum_revenue("revenue"),
        F.count("produit").alias("products"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.min(sort_key)["produit"].alias("favourite_product"),
    )
    return (
        customers.select("id_client", "pays")
        .join(customer_stats, "id_client", "left")
        .withColumns(
            {name: or_zero(name) for name in ("purchases", "revenue", "products")}
        )
    )


def recency_frequency_spend(facts: DataFrame) -> DataFrame:
    """Compute recency, purchase count and revenue per buyer.

    Recency is the number of days from the buyer's last purchase to the latest by any buyer.
    """
    buyers = checkpoint(
        dated_purchases(facts)
        .groupBy("id_client")
        .agg(
            F.unix_date(F.max("date")).alias("last_day"),
            F.count("*").alias("purchases"),
            round_to_cents(sum_or_zero("montant")).alias("revenue"),
        )
    )
    latest_day = collect_as_literals(buyers.agg(F.max("last_day").alias("day")))["day"]
    recency = (latest_day - F.col("last_day")).alias("recency_days")
    return buyers.select("id_client", recency, "purchases", "revenue")


def rfm_scores(facts: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend (RFM).

    Scores reflect the fraction of buyers with a strictly worse value. They are monotonic, so four
    thresholds per metric determine them. Thresholds are computed from counts of distinct values,
    which avoids sorting or joining the customer rows.
    """
    buyers = recency_frequency_spend(facts)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchases"),
        "m_score": F.col("revenue"),
    }
    value_counts = checkpoint(
        buyers.select(
            *[metric.cast("double").alias(name) for name, metric in metrics.items()]
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("buyers"))
    )
    cumulative_df = with_window_columns(
        value_counts,
        ["measure"],
        ["merit"],
        through=running_sum("buyers"),
        everyone=group_sum("buyers"),
    )
    count_below = F.col("through") - F.col("buyers")
    quintiles = range(1, MAX_RFM_SCORE)

    def get_threshold(name: str, quintile: int) -> Column:
        meets_threshold = (F.col("measure") == name) & (
            MAX_RFM_SCORE * count_below >= quintile * F.col("everyone")
        )
        return F.min(F.when(meets_threshold, F.col("merit"))).alias(
            f"{name}_{quintile}"
        )

    thresholds = collect_as_literals(
        cumulative_df.agg(
            *[get_threshold(name, q) for name in metrics for q in quintiles]
        )
    )
    return buyers.withColumns(
        {
            name: 1
            + sum(
                or_zero((metric >= thresholds[f"{name}_{q}"]).cast("int"))
                for q in quintiles
            )
            for name, metric in metrics.items()
        }
    )


def cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute retention rate and revenue by monthly sign-up cohort and months since sign-up."""
    cohort_members = drop_missing(customers, ["date_inscription"]).select(
        "id_client", truncate_to_month("date_inscription").alias("signed_up")
    )
    cohort_sizes = cohort_members.groupBy("signed_up").agg(
        F.count("*").alias("cohort_size")
    )
    # Pre-aggregate to one row per customer and month to avoid skewed join keys.
    active_months = (
        dated_purchases(facts)
        .groupBy("id_client", truncate_to_month("date").alias("month"))
        .agg(sum_revenue())
    )
    month_offset = (month_number("month") - month_number("signed_up")).alias(
        "month_offset"
    )
    cohort_activity = (
        active_months.join(cohort_members, "id_client")
        .filter(F.col("month") >= F.col("signed_up"))
        .groupBy("signed_up", month_offset)
        .agg(F.count("*").alias("active_customers"), sum_revenue("revenue"))
    )
    return cohort_activity.join(cohort_sizes, "signed_up").select(
        year_month("signed_up").alias("cohort"),
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def purchase_sequence(facts: DataFrame) -> DataFrame:
    """Number each customer's purchases chronologically.

    Each row includes the seconds since the previous purchase and the running revenue.
    """
    purchases = dated_purchases(facts).select(
        "id_client", "id_achat", "date_achat", or_zero("montant").alias("amount")
    )
    return with_window_columns(
        purchases,
        ["id_client"],
        ["date_achat", F.asc_nulls_last("id_achat"), "amount"],
        purchase_no=row_number(),
        before=lag("date_achat"),
        spent=running_sum("amount"),
    ).select(
        "id_client",
        "purchase_no",
        "id_achat",
        "date_achat",
        seconds_between("before", "date_achat").alias("seconds_since_prev"),
        round_to_cents("spent").alias("running_revenue"),
    )


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, highest first, with individual and cumulative share."""
    customer_revenue = (
        drop_missing(facts, ["id_client"])
        .groupBy("id_client")
        .agg(round_to_cents(sum_or_zero("montant")).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    return with_window_columns(
        customer_revenue,
        [],
        [F.desc("revenue"), "id_client"],
        place=row_number(),
        so_far=running_sum("revenue"),
        overall=group_sum("revenue"),
    ).select(
        "id_client",
        "place",
        "revenue",
        (F.col("revenue") / F.col("overall")).alias("share"),
        (F.col("so_far") / F.col("overall")).alias("cumulative_share"),
    )

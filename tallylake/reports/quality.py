"""Data quality reports on the raw feeds, rejected records and recoverable records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import sum_revenue, sum_or_zero
from tallylake.functions.parsing import (
    day_first_timestamp_or_null,
    local_amount_or_null,
    to_id_or_null,
    to_number_or_null,
    to_timestamp_or_null,
)
from tallylake.functions.text import null_if_missing, strip
from tallylake.functions.times import seconds_between
from tallylake.operators.cleaning import (
    NEGATIVE,
    OUTLIER,
    SUPERSEDED,
    flag_rejected_achats,
    cast_achats,
)
from tallylake.operators.quantiles import exact_quantiles
from tallylake.operators.rows import drop_missing, with_columns_evaluated_once
from tallylake.schemas import FEED_COLUMNS, REQUIRED_ACHAT_COLUMNS, SEQ
from tallylake.sources.literal import create_literal_df

# A purchase is late-arriving if it is loaded more than this long after its event time.
LATE_AFTER_SECONDS = 24 * 60 * 60


def column_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing, unparseable, padded and distinct values in each raw feed column.

    Rows are grouped by value first, so each distinct string is checked only once.
    """
    unpivoted_dfs = [
        raw_df.unpivot([], list(FEED_COLUMNS[name]), "column_name", "value").select(
            F.lit(name).alias("table_name"),
            "column_name",
            null_if_missing("value").alias("value"),
        )
        for name, raw_df in feeds.items()
    ]
    # Keeps the columns of an empty feed in the result.
    all_columns = create_literal_df(
        unpivoted_dfs[0].sparkSession,
        [(name, column) for name in feeds for column in FEED_COLUMNS[name]],
        "table_name string, column_name string",
    )
    name = F.col("column_name")
    value = F.col("value")
    row_count = F.col("rows")
    is_unparseable = value.isNotNull() & (
        F.when(name.startswith("id_"), to_id_or_null(value).isNull())
        .when(name.startswith("date_"), to_timestamp_or_null(value).isNull())
        .when(name == "montant", to_number_or_null(value).isNull())
    )
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("rows"))
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("missing_values"),
            sum_or_zero(F.when(is_unparseable, row_count)).alias("unreadable"),
            sum_or_zero(F.when(value != strip(value), row_count)).alias("padded"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def cleaning_funnel(raw_df: DataFrame, group_column: str = "delivered_on") -> DataFrame:
    """Count the purchase records that pass each cleaning step, per delivery.

    Cleaning is applied to the whole table, not to each delivery separately.
    """
    reason = F.col("reason")
    downstream_reasons_by_step = {
        "complete": [NEGATIVE, OUTLIER, SUPERSEDED],
        "non_negative": [OUTLIER, SUPERSEDED],
        "within_fences": [SUPERSEDED],
    }
    deliveries = flag_rejected_achats(raw_df, keep=[group_column]).groupBy(group_column)
    return deliveries.agg(
        F.count("*").alias("rows_in"),
        *[
            F.count_if(reason.isNull() | reason.isin(downstream_reasons)).alias(step)
            for step, downstream_reasons in downstream_reasons_by_step.items()
        ],
        F.count_if(reason.isNull()).alias("rows_out"),
        (F.count(reason) / F.count("*")).alias("removed_share"),
    )


def recoverable_achats(raw_df: DataFrame) -> DataFrame:
    """Reparse purchases that fail only because of a day-first date or a locale-formatted amount."""
    with_raw_values = raw_df.withColumns(
        {"_time": F.col("date_achat"), "_amount": F.col("montant")}
    )
    is_invalid_time = F.col("date_achat").isNull()
    is_invalid_amount = F.col("montant").isNull()
    purchases_with_ids = drop_missing(
        cast_achats(with_raw_values), ["id_achat", "id_client"]
    )
    repaired_field = F.when(is_invalid_time & is_invalid_amount, "both").when(
        is_invalid_time, "date_achat"
    )
    reparsed_df = with_columns_evaluated_once(
        purchases_with_ids.filter(is_invalid_time | is_invalid_amount),
        {
            "date_achat": F.coalesce(
                "date_achat", day_first_timestamp_or_null("_time")
            ),
            "montant": F.coalesce("montant", local_amount_or_null("_amount")),
            "repaired": repaired_field.otherwise("montant"),
        },
    )
    return drop_missing(reparsed_df, REQUIRED_ACHAT_COLUMNS).select(
        SEQ, *REQUIRED_ACHAT_COLUMNS, "repaired"
    )


def revenue_without_country(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize purchases not attributed to any country, per customer and with the reason."""
    per_customer = facts.groupBy("id_client").agg(
        F.count("*").alias("purchases"),
        sum_revenue(),
        F.min("date_achat").alias("first_purchase"),
        F.max("date_achat").alias("last_purchase"),
    )
    country_lookup = customers.select("id_client", "pays", F.lit(True).alias("known"))
    reason = (
        F.when(F.col("id_client").isNull(), "no_id")
        .when(F.col("known"), "no_country")
        .otherwise("unknown_customer")
    )
    return (
        per_customer.join(country_lookup, "id_client", "left")
        .filter(F.col("pays").isNull())
        .select(reason.alias("reason"), *per_customer.columns)
    )


def arrival_delays(
    facts: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS
) -> DataFrame:
    """Report late-arriving rows, their revenue and the median and max delay per purchase day."""
    delays = drop_missing(facts, ["date_achat"]).select(
        "date", "montant", seconds_between("date_achat", "loaded_at").alias("delay")
    )
    is_late = F.col("delay") > late_after_seconds
    daily_stats = delays.groupBy("date").agg(
        F.count("*").alias("purchases"),
        F.count_if(is_late).alias("late_purchases"),
        sum_or_zero(F.when(is_late, F.col("montant"))).alias("late_revenue"),
        F.max("delay").alias("max_delay_s"),
    )
    medians = exact_quantiles(delays, "delay", {"median_delay_s": 0.5}, ["date"])
    return daily_stats.join(medians, "date", "left").select(
        "date",
        "purchases",
        "late_purchases",
        "late_revenue",
        "median_delay_s",
        "max_delay_s",
    )

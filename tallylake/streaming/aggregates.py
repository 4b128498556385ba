"""Streaming queries that incrementally maintain aggregates.

Rows are processed however late they arrive, so no watermark is set. State bounded by the number of
calendar periods is kept in Spark's state store. State that grows with purchase volume is kept in
lake tables instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.amounts import or_zero, sum_revenue
from tallylake.functions.times import (
    truncate_to_day,
    hour_of,
    seconds_between,
    year_month,
)
from tallylake.operators import star
from tallylake.operators.keyed import latest_per_key
from tallylake.operators.rows import drop_missing
from tallylake.operators.staging import stage
from tallylake.plans.incremental import (
    filter_by_batch_keys,
    merge_into,
    filter_by_batch_range,
)
from tallylake.reports.quality import LATE_AFTER_SECONDS
from tallylake.reports.responses import FAILED, response_lags
from tallylake.session import run_in_parallel
from tallylake.sources.lake import GOLD, QUARANTINE, SILVER, Lake, Table
from tallylake.streaming.runner import start_gold_table_query, start_foreach_batch_query

LIVE_DAILY = "live_daily"
LIVE_HOURLY = "live_hourly"
LIVE_MONTHLY = "live_monthly"
ENDPOINT_HEALTH = "endpoint_health"
LATE_ACHATS = "late_achats"

# A response is stale if its data was older than this when it was served.
STALE_AFTER_SECONDS = 24 * 60 * 60


def daily_revenue(
    achats: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily revenue aggregate. Late rows update the totals for their purchase date."""
    daily_totals = star.agg_daily(star.as_facts(achats))
    return start_gold_table_query(daily_totals, lake, LIVE_DAILY, ["date"], every)


def stream_endpoint_health(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of failed and stale responses per endpoint and day."""
    lag = F.col("server_lag_s")
    health_metrics = (
        response_lags(responses)
        .groupBy("endpoint", truncate_to_day("received_at").alias("date"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("outcome") == FAILED).alias("failed"),
            F.count_if(lag > STALE_AFTER_SECONDS).alias("stale"),
            F.max(lag).alias("max_lag_s"),
        )
    )
    return start_gold_table_query(
        health_metrics, lake, ENDPOINT_HEALTH, ["endpoint", "date"], every
    )


def stream_hourly_revenue_by_country(
    achats: DataFrame, customers: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Aggregate purchases by country and hour, dropping duplicates and quarantining late rows."""

    def apply_batch(batch: DataFrame, lake: Lake) -> None:
        seen_table = lake.table(SILVER, "delivered_achats")
        new_rows = stage(
            _drop_seen_rows(seen_table, drop_missing(batch, ["date_achat"]).distinct())
        )
        is_late = seconds_between("date_achat", "loaded_at") > LATE_AFTER_SECONDS
        hourly_totals = (
            drop_missing(
                star.fact_purchases(new_rows.filter(~is_late), customers), ["pays"]
            )
            .groupBy("pays", hour_of("date_achat").alias("hour_start"))
            .agg(F.count("*").alias("purchases"), sum_revenue())
        )
        writes = {
            GOLD: partial(
                _merge_increments,
                lake.table(GOLD, LIVE_HOURLY),
                hourly_totals,
                ["hour_start", "pays"],
            ),
            QUARANTINE: partial(
                lake.table(QUARANTINE, LATE_ACHATS).append, new_rows.filter(is_late)
            ),
        }
        run_in_parallel(lake.spark, writes)
        # Mark rows as seen last, so a replayed batch identifies the same rows as new.
        seen_table.append(new_rows)

    return start_foreach_batch_query(achats, lake, LIVE_HOURLY, apply_batch, every)


def corrected_monthly_revenue(
    achats: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly revenue based on the latest version of each purchase.

    Each batch adds the new versions and retracts those they supersede, even from other months.
    """
    key = ["id_achat"]
    order_by = ["date_achat", "loaded_at", "montant"]

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_per_key(existing.unionByName(incoming), key, order_by)

    def apply_batch(batch: DataFrame, lake: Lake) -> None:
        current_table = lake.table(SILVER, "current_achats")
        incoming = drop_missing(star.as_facts(batch), [*key, "date_achat", "montant"])
        incoming = incoming.select(*key, *order_by)
        before = incoming.limit(0)
        if current_table.exists():
            before = stage(filter_by_batch_keys(current_table.read(), incoming, key))
        after = stage(merge_latest(before, incoming))
        increments = _aggregate_monthly_totals(after, sign=1).unionByName(
            _aggregate_monthly_totals(before, sign=-1)
        )
        # Upsert the versions last, so a replayed batch computes the same increments.
        _merge_increments(lake.table(GOLD, LIVE_MONTHLY), increments, ["year_month"])
        merge_into(current_table, after, key, merge_latest)

    return start_foreach_batch_query(achats, lake, LIVE_MONTHLY, apply_batch, every)


def read_monthly_revenue(lake: Lake) -> DataFrame:
    """Read the output of `corrected_monthly_revenue`, excluding months with no transactions."""
    revenue = (F.col("exact_revenue").cast("double") + F.col("remainder")).alias(
        "revenue"
    )
    monthly_totals = lake.read(GOLD, LIVE_MONTHLY).filter(F.col("transactions") > 0)
    return monthly_totals.select("year_month", "transactions", revenue)


def _aggregate_monthly_totals(versions: DataFrame, sign: int) -> DataFrame:
    # Decimals avoid floating-point drift over repeated additions and retractions. Amounts that
    # overflow the type, and digits beyond six decimal places, are tracked in `remainder`.
    decimal_amount = or_zero(F.col("montant").try_cast("decimal(18,6)"))
    return versions.groupBy(year_month("date_achat").alias("year_month")).agg(
        (sign * F.count("*")).alias("transactions"),
        (sign * F.sum(decimal_amount)).cast("decimal(38,6)").alias("exact_revenue"),
        (sign * F.sum(F.col("montant") - decimal_amount.cast("double"))).alias(
            "remainder"
        ),
    )


def _merge_increments(table: Table, increments: DataFrame, key: Sequence[str]) -> None:
    def sum_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in incoming.columns if name not in key]
        return existing.unionByName(incoming).groupBy(*key).agg(*sums)

    merge_into(table, increments, key, sum_by_key)


def _drop_seen_rows(seen_table: Table, batch: DataFrame) -> DataFrame:
    """Drop rows that were already processed.

    Redelivered rows keep their load time, so only the batch's `loaded_at` range is scanned.
    """
    if not seen_table.exists():
        return batch
    seen_rows = filter_by_batch_range(seen_table.read(), batch, "loaded_at").select(
        F.struct("*").alias("_seen")
    )
    return batch.join(
        seen_rows, F.struct(*batch.columns) == F.col("_seen"), "left_anti"
    )

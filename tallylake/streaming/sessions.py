"""Sessionize each customer's purchases using an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.amounts import or_zero
from tallylake.functions.times import EPOCH, time_literal
from tallylake.operators.joins import lookup_join
from tallylake.operators.staging import stage_unless_small
from tallylake.operators.star import as_facts
from tallylake.reports.customers import dated_purchases
from tallylake.sources.lake import GOLD, Lake
from tallylake.streaming.runner import start_foreach_batch_query

SESSIONS = "shopping_sessions"

# A gap longer than this between consecutive purchases starts a new session.
SESSION_GAP_MINUTES = 30

_SORT_COLUMNS = ("session_start", "id_client")


def shopping_sessions(
    achats: DataFrame,
    lake: Lake,
    every: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Maintain a table of all sessions, including open ones. A late purchase may merge two."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def apply_batch(batch: DataFrame, lake: Lake) -> None:
        table = lake.table(GOLD, SESSIONS)
        spans = _aggregate_by_time_bucket(dated_purchases(as_facts(batch)), gap)
        if not table.exists():
            table.replace(_merge_spans(spans, gap))
            return
        spans = stage_unless_small(spans)
        # Sort by time to cluster old sessions into files that later batches need not rewrite.
        table.rewrite(
            affected=lambda existing: _find_sessions_within_gap(existing, spans, gap),
            change=lambda existing: _merge_spans(
                existing.unionByName(spans), gap
            ).orderBy(*_SORT_COLUMNS),
        )

    return start_foreach_batch_query(achats, lake, SESSIONS, apply_batch, every)


def _aggregate_by_time_bucket(purchases: DataFrame, gap: Column) -> DataFrame:
    """Pre-aggregate each customer's purchases into time buckets of width `gap`.

    Purchases in one bucket always share a session. The rows sorted per window partition are then
    bounded by the number of buckets, regardless of the customer's purchase volume.
    """
    bucket = F.call_function("div", F.col("date_achat") - time_literal(EPOCH), gap)
    purchase_spans = purchases.select(
        "id_client",
        bucket.alias("_part"),
        F.col("date_achat").alias("session_start"),
        F.col("date_achat").alias("session_end"),
        F.lit(1).alias("purchases"),
        or_zero("montant").alias("revenue"),
    )
    return _aggregate_spans(purchase_spans)


def _merge_spans(spans: DataFrame, gap: Column) -> DataFrame:
    window = Window.partitionBy("id_client").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_previous_end.isNull() | (
        F.col("session_start") - max_previous_end > gap
    )
    flagged_spans = spans.withColumn("_opens", is_new_session.cast("int"))
    return _aggregate_spans(
        flagged_spans.withColumn("_part", F.sum("_opens").over(window))
    )


def _find_sessions_within_gap(
    existing: DataFrame, spans: DataFrame, gap: Column
) -> DataFrame:
    time_bounds = spans.groupBy("id_client").agg(
        (F.min("session_start") - gap).alias("_from"),
        (F.max("session_end") + gap).alias("_to"),
    )
    return lookup_join(existing, time_bounds, ["id_client"], "inner").filter(
        (F.col("session_end") >= F.col("_from"))
        & (F.col("session_start") <= F.col("_to"))
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("id_client", "_part")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("_part")
    )

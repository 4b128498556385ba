"""Streaming jobs that process all available data in an input table and return their sink table.

When rerun with the same `lake_root`, a job resumes with the files that arrived since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.common import read_customers
from tallylake.operators.staging import stage_unless_small
from tallylake.plans.publish import import_store
from tallylake.schemas import ACHAT_COLUMNS
from tallylake.sources.inputs import read_input, stream_input
from tallylake.sources.lake import AUDIT, GOLD, SERVING, SILVER, Lake
from tallylake.streaming import aggregates, ingest, sessions
from tallylake.streaming.runner import create_small_state_session


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest each upload into bronze exactly once, and return the ingestion log."""
    lake = Lake.open(spark, lake_root)
    uploads = stream_input(spark, data_dir, "source_files")
    ingest.ingest_uploads(uploads, lake).awaitTermination()
    return lake.read(AUDIT, ingest.INGESTION_LOG)


def stream_clean_achats(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain the latest valid version of each incoming purchase in silver."""
    lake = Lake.open(spark, lake_root)
    raw_df = stream_input(spark, data_dir, "raw_achats")
    ingest.validate_achats(raw_df, lake).awaitTermination()
    return lake.read(SILVER, ingest.VALID_ACHATS).select(*ACHAT_COLUMNS)


def stream_upsert_clients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert a stream of customer updates into the serving store."""
    lake = Lake.open(spark, lake_root)
    updates = stream_input(spark, data_dir, "lake_clients")
    import_store(lake, clients=read_input(spark, data_dir, "served_clients"))
    ingest.upsert_clients(updates, lake).awaitTermination()
    return lake.read(SERVING, "dim_client").drop("_seq")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain the daily aggregate, updating earlier days when late rows arrive."""
    lake = Lake.open(spark, lake_root)
    achats = stream_input(create_small_state_session(spark), data_dir, "lake_achats")
    aggregates.daily_revenue(achats, lake).awaitTermination()
    return lake.read(GOLD, aggregates.LIVE_DAILY)


def stream_country_hourly_revenue(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate deduplicated purchases by country and hour, routing late rows separately."""
    lake = Lake.open(spark, lake_root)
    achats = stream_input(spark, data_dir, "lake_achats")
    countries = stage_unless_small(read_customers(spark, data_dir, "pays"))
    aggregates.stream_hourly_revenue_by_country(
        achats, countries, lake
    ).awaitTermination()
    hourly_df = lake.read(GOLD, aggregates.LIVE_HOURLY)
    return hourly_df.select("pays", "hour_start", "purchases", "revenue")


def stream_corrected_monthly_revenue(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain monthly revenue as corrections supersede earlier versions of purchases."""
    lake = Lake.open(spark, lake_root)
    achats = stream_input(spark, data_dir, "lake_achats")
    aggregates.corrected_monthly_revenue(achats, lake).awaitTermination()
    return aggregates.read_monthly_revenue(lake)


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Group each customer's incoming purchases into shopping sessions."""
    lake = Lake.open(spark, lake_root)
    achats = stream_input(spark, data_dir, "lake_achats")
    sessions.shopping_sessions(achats, lake).awaitTermination()
    return lake.read(GOLD, sessions.SESSIONS)


def stream_freshness_monitor(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count failed and stale dashboard responses per endpoint and day."""
    lake = Lake.open(spark, lake_root)
    responses = stream_input(
        create_small_state_session(spark), data_dir, "api_responses"
    )
    aggregates.stream_endpoint_health(responses, lake).awaitTermination()
    return lake.read(GOLD, aggregates.ENDPOINT_HEALTH)

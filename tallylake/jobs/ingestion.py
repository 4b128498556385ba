"""Jobs that ingest and clean deliveries and uploads, and run full lake refreshes from them."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import truncate_to_day
from tallylake.jobs.common import WRITE_TIME, read_raw_feed, read_raw_feeds
from tallylake.plans import bronze, folders, refresh, silver
from tallylake.schemas import ACHAT_COLUMNS, ACHATS, CLIENT_COLUMNS, CLIENTS, WRITTEN_AT
from tallylake.session import run_in_parallel
from tallylake.sources.inputs import read_input
from tallylake.sources.lake import BRONZE, GOLD, SERVING, SILVER, Lake, write_tables
from tallylake.sources.uploads import OTHER_FEED, infer_feed, parse_upload_records


def bronze_copy_sources(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Copy each object's latest upload to sources and bronze, and return sizes and checksums."""
    uploads = read_input(spark, data_dir, "source_files")
    return bronze.copy_sources(uploads, Lake.open(spark, lake_root)).select(
        "object_name",
        "file_id",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def bronze_load_achats(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse all purchase uploads into bronze, filling missing columns with nulls."""
    lake = Lake.open(spark, lake_root)
    uploads = read_input(spark, data_dir, "source_files")
    bronze.load_uploads(uploads, lake, [ACHATS], require_all_columns=False)
    return lake.read(BRONZE, ACHATS).select("file_id", "record_no", *ACHAT_COLUMNS)


def bronze_load_clients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse all customer uploads into bronze, rejecting any file with missing columns."""
    lake = Lake.open(spark, lake_root)
    bronze.load_uploads(read_input(spark, data_dir, "source_files"), lake, [CLIENTS])
    return lake.read(BRONZE, CLIENTS).select(
        "file_id", "record_no", *CLIENT_COLUMNS, "extra"
    )


def silver_clean_clients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write each customer's latest record to silver, normalized and typed, and audit the load."""
    raw_df = read_raw_feed(spark, data_dir, CLIENTS)
    return silver.store_silver(CLIENTS, raw_df, Lake.open(spark, lake_root)).select(
        *CLIENT_COLUMNS
    )


def silver_clean_achats(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate purchases, write the latest version of each to silver, and audit the load."""
    raw_df = read_raw_feed(spark, data_dir, ACHATS)
    return silver.store_silver(ACHATS, raw_df, Lake.open(spark, lake_root)).select(
        *ACHAT_COLUMNS
    )


def silver_clean_other_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write all other uploads to silver, dropping empty and duplicate records."""
    uploads = read_input(spark, data_dir, "source_files").filter(
        infer_feed() == OTHER_FEED
    )
    cleaned_df = silver.clean_other_records(parse_upload_records(uploads))
    silver_df = (
        Lake.open(spark, lake_root).table(SILVER, "other_uploads").replace(cleaned_df)
    )
    return silver_df.select("file_id", "record_no", "fields")


def silver_run_audit(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load both feeds through bronze to silver, and report dropped rows and remaining nulls."""
    lake = Lake.open(spark, lake_root)
    write_tables(read_raw_feeds(spark, data_dir), lake, BRONZE)
    return silver.run_silver(lake)


def silver_run_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean and audit each upload separately, selecting the cleaning rules by file name."""
    uploads = read_input(spark, data_dir, "source_files")
    return silver.run_silver_per_upload(uploads, Lake.open(spark, lake_root))


def ingest_folder_to_silver(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load current uploads of all types through bronze to silver, and report on each upload."""
    uploads = read_input(spark, data_dir, "source_files")
    return folders.ingest_folder(uploads, Lake.open(spark, lake_root))


def export_silver_csv(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean both feeds, export the silver tables as CSV, and read the exported records back."""
    lake = Lake.open(spark, lake_root)
    feeds = read_raw_feeds(spark, data_dir)
    run_in_parallel(
        spark,
        {
            name: partial(silver.store_silver, name, df, lake)
            for name, df in feeds.items()
        },
    )
    exported = silver.export_silver(lake)
    clients, achats = (
        exported[name].select(
            F.lit(name).alias("table_name"), F.col(key).alias("record_id"), "*"
        )
        for name, key in ((CLIENTS, "id_client"), (ACHATS, "id_achat"))
    )
    return clients.unionByName(achats.drop("id_achat"), allowMissingColumns=True)


def refresh_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
) -> DataFrame:
    """Refresh every layer from the raw feeds, and return the served monthly revenue growth."""
    lake = Lake.open(spark, lake_root)
    refresh.refresh(read_raw_feeds(spark, data_dir), lake, written_at)
    return lake.read(SERVING, "agg_monthly").drop(WRITTEN_AT)


def refresh_from_files(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the lake up to gold from the current uploads, and return revenue by country."""
    lake = Lake.open(spark, lake_root)
    refresh.rebuild_from_uploads(read_input(spark, data_dir, "source_files"), lake)
    return lake.read(GOLD, "revenue_by_country")


def refresh_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
    stop_after: str = "gold fact",
) -> DataFrame:
    """Simulate an interrupted refresh, resume it, and return the served purchases."""
    lake = Lake.open(spark, lake_root)
    feeds = read_raw_feeds(spark, data_dir)
    run_id = uuid.uuid4().hex
    for step in refresh.run_refresh_steps(feeds, lake, run_id, written_at):
        if step == stop_after:
            break
    refresh.refresh(feeds, lake, written_at, run_id)
    served_df = lake.read(SERVING, "fact_purchases")
    return served_df.select(
        *ACHAT_COLUMNS, "pays", truncate_to_day("date").alias("date")
    )

"""Data quality jobs for uploads, deliveries and the purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.common import (
    read_customers,
    read_facts,
    read_raw_feed,
    read_raw_feeds,
)
from tallylake.operators.cleaning import get_rejected_achats, usable_achats
from tallylake.operators.staging import stage
from tallylake.reports import outliers, quality, uploads
from tallylake.schemas import ACHAT_COLUMNS, ACHATS, SEQ
from tallylake.sources.inputs import read_input
from tallylake.sources.lake import QUARANTINE, SERVING, Lake


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's schema from all of its records."""
    return uploads.inferred_schemas(read_input(spark, data_dir, "source_files"))


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer or purchase upload's header with the expected columns."""
    return uploads.schema_drift(read_input(spark, data_dir, "source_files"))


def publish_type_by_name(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish uploads as documents, inferring types from column names, and report cast failures."""
    typed_df = stage(
        uploads.cast_by_column_name(read_input(spark, data_dir, "source_files"))
    )
    collection = Lake.open(spark, lake_root).table(SERVING, "upload_documents")
    collection.replace(uploads.typed_upload_documents(typed_df))
    return uploads.cast_failure_counts(typed_df)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable, padded and distinct values in each column of both feeds."""
    return quality.column_profile(read_raw_feeds(spark, data_dir))


def amount_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles and IQR fences used in purchase cleaning, and their outliers."""
    return outliers.fence_summary(usable_achats(read_raw_feed(spark, data_dir, ACHATS)))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the IQR fences of purchase amounts in bounded memory, and report outliers."""
    valid_df = usable_achats(read_raw_feed(spark, data_dir, ACHATS))
    return outliers.approximate_fence_summary(valid_df).drop("iqr")


def quarantine_rejected_achats(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine the raw purchase records dropped by cleaning, with their rejection reasons."""
    rejected_df = get_rejected_achats(read_raw_feed(spark, data_dir, ACHATS))
    quarantined_df = (
        Lake.open(spark, lake_root)
        .table(QUARANTINE, "rejected_achats")
        .replace(rejected_df)
    )
    return quarantined_df.select(SEQ, "reason", *ACHAT_COLUMNS)


def delivery_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase records that pass each cleaning stage, per daily delivery."""
    return quality.cleaning_funnel(read_raw_feed(spark, data_dir, ACHATS))


def recover_local_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover purchases rejected only for a day-first date or a locale-formatted amount."""
    return quality.recoverable_achats(read_raw_feed(spark, data_dir, ACHATS))


def unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between total revenue and revenue by country, per customer."""
    countries = read_customers(spark, data_dir, "pays")
    return quality.revenue_without_country(read_facts(spark, data_dir), countries)


def product_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier amounts within each product."""
    return outliers.outliers_per_product(read_input(spark, data_dir, "lake_achats"))


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers iteratively until convergence, to show what a single pass misses."""
    return outliers.trim_until_stable(read_input(spark, data_dir, "lake_achats"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the load delay of each day's purchases, to size the reprocessing lookback window."""
    return quality.arrival_delays(read_facts(spark, data_dir))

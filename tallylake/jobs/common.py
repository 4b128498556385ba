"""Input readers and default timestamps shared across jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import star
from tallylake.operators.staging import is_small
from tallylake.schemas import FEED_COLUMNS, SEQ
from tallylake.sources.inputs import read_input

# Fixed defaults keep job results reproducible. Scheduled runs pass their own timestamps.
WRITE_TIME = datetime(2026, 1, 1, 3)
READ_TIME = datetime(2024, 7, 1, 12, 0, 0, 500_000)
VIEW_TIME = datetime(2024, 7, 1, 12, 1)
FIRST_LOAD_UNTIL = datetime(2024, 7, 1)
MODEL_CUT_OFF = date(2024, 10, 1)
EARLIER_MODEL_CUT_OFF = date(2024, 7, 1)


def read_raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw `clients` or `achats` feed.

    Small tables are repartitioned because they often have a single Parquet row group, which would
    run all parsing in one task.
    """
    raw_df = read_input(spark, data_dir, f"raw_{feed}")
    return raw_df.repartition(SEQ) if is_small(raw_df) else raw_df


def read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw customer and purchase feeds, keyed by feed name."""
    return {feed: read_raw_feed(spark, data_dir, feed) for feed in FEED_COLUMNS}


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase history without the country column, avoiding a join."""
    return star.as_facts(read_input(spark, data_dir, "lake_achats"))


def read_customers(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Read the customer dimension, limited to `attributes` if any are given."""
    return star.dim_client(read_input(spark, data_dir, "lake_clients"), *attributes)


def facts_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase fact table, including each customer's country."""
    purchases_df = read_input(spark, data_dir, "lake_achats")
    return star.fact_purchases(purchases_df, read_customers(spark, data_dir, "pays"))


def compute_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by country."""
    return star.revenue_by_country(
        read_facts(spark, data_dir), read_customers(spark, data_dir, "pays")
    )

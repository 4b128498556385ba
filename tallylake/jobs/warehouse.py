"""Jobs that build, export and maintain the gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.amounts import sum_revenue
from tallylake.functions.times import truncate_to_day, time_literal
from tallylake.jobs.common import (
    FIRST_LOAD_UNTIL,
    compute_country_revenue,
    read_customers,
    read_facts,
    facts_with_country,
    read_raw_feed,
    read_raw_feeds,
)
from tallylake.operators import star
from tallylake.operators.cleaning import clean_achats
from tallylake.operators.rows import filter_date_range
from tallylake.operators.staging import stage
from tallylake.plans import incremental
from tallylake.plans.deliveries import apply_delivery
from tallylake.plans.gold import export_gold, run_gold
from tallylake.plans.maintenance import maintain
from tallylake.plans.serving import export_documents
from tallylake.schemas import ACHAT_COLUMNS, ACHATS, CLIENTS, GOLD_TABLES, SEQ
from tallylake.sources.exports import write_csv
from tallylake.sources.inputs import read_input
from tallylake.sources.lake import EXPORTS, GOLD, SILVER, Lake

_FACT_DOCUMENT_SCHEMA = (
    "id_achat bigint, id_client bigint, date_achat string, montant double, produit string, "
    "pays string, date string"
)


def gold_build_star_schema(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    clients: str = "lake_clients",
    achats: str = "lake_achats",
) -> DataFrame:
    """Build all eight gold tables from two input tables, and return their control totals."""
    return run_gold(
        Lake.open(spark, lake_root),
        read_input(spark, data_dir, clients, layout="lake_clients"),
        read_input(spark, data_dir, achats, layout="lake_achats"),
    )


def gold_dim_client(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the customer dimension, keeping the first row per customer."""
    return _write_gold_table(read_customers(spark, data_dir), "dim_client", lake_root)


def gold_dim_date(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the date dimension, with one row per distinct purchase date."""
    return _write_gold_table(
        star.dim_date(read_facts(spark, data_dir)), "dim_date", lake_root
    )


def gold_fact_purchases(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the purchase fact table, enriched with customer country and purchase date."""
    return _write_gold_table(
        facts_with_country(spark, data_dir), "fact_purchases", lake_root
    )


def gold_kpis(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write total revenue, transaction count and average order value."""
    return _write_gold_table(star.kpis(read_facts(spark, data_dir)), "kpis", lake_root)


def gold_agg_daily(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write transaction count, revenue and average order value per day."""
    return _write_gold_table(
        star.agg_daily(read_facts(spark, data_dir)), "agg_daily", lake_root
    )


def gold_agg_monthly(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write monthly revenue and revenue growth."""
    monthly_df = star.agg_monthly(star.agg_daily(read_facts(spark, data_dir)))
    return _write_gold_table(monthly_df, "agg_monthly", lake_root)


def gold_revenue_by_country(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write revenue and transaction count per country."""
    return _write_gold_table(
        compute_country_revenue(spark, data_dir), "revenue_by_country", lake_root
    )


def gold_stats_by_product(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write count, revenue, mean, exact median and standard deviation per product."""
    return _write_gold_table(
        star.stats_by_product(read_facts(spark, data_dir)),
        "stats_by_product",
        lake_root,
    )


def export_gold_csv(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build gold, export all eight tables as CSV, and return the control totals of the files."""
    lake = Lake.open(spark, lake_root)
    gold_build_star_schema(spark, data_dir, lake.root)
    return export_gold(lake)


def export_dim_client_csv(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the customer dimension as CSV, and read the export back."""
    output_path = f"{Lake.open(spark, lake_root).root}/{EXPORTS}/dim_client_csv"
    return write_csv(read_customers(spark, data_dir), output_path)


def export_fact_documents(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the purchase fact table as JSON Lines, and return each line with its parsed fields."""
    lake = Lake.open(spark, lake_root)
    lines = export_documents(
        facts_with_country(spark, data_dir), lake, "fact_purchases"
    )
    return lines.select(
        F.inline(F.array(F.from_json("document", _FACT_DOCUMENT_SCHEMA))), "document"
    )


def merge_deliveries_into_lake(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Merge the cleaned deliveries into the purchase history table on purchase id.

    If the table does not exist, it is initialized from the input purchase history.
    """
    table = Lake.open(spark, lake_root).table(SILVER, "purchase_history")
    if not table.exists():
        incremental.initialize_history(
            table, read_input(spark, data_dir, "lake_achats")
        )
    batch_df = clean_achats(
        read_raw_feed(spark, data_dir, ACHATS).select(SEQ, *ACHAT_COLUMNS)
    )
    return incremental.merge_purchases(table, batch_df)


def refresh_gold_incrementally(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch_starts: Sequence[date] = (date(2025, 7, 1), date(2025, 8, 1)),
) -> DataFrame:
    """Apply deliveries to gold in batches, and return the daily, country and product aggregates.

    Each date in `batch_starts` starts a new batch. If any gold table is missing, gold is first
    built from the history.
    """
    lake = Lake.open(spark, lake_root)
    feeds = read_raw_feeds(spark, data_dir)
    if not all(lake.table(GOLD, name).exists() for name in GOLD_TABLES):
        gold_build_star_schema(spark, data_dir, lake.root)
    for start, next_start in pairwise([None, *batch_starts, None]):
        end = next_start and next_start - timedelta(1)
        batch = {
            name: filter_date_range(df, "delivered_on", start, end)
            for name, df in feeds.items()
        }
        apply_delivery(lake, f"{start} to {end}", batch[CLIENTS], batch[ACHATS])
    summary_columns = {
        "agg_daily": ("date", "transactions"),
        "revenue_by_country": ("pays", "transactions"),
        "stats_by_product": ("produit", "count"),
    }
    summaries = [
        lake.read(GOLD, name).select(
            F.lit(name), F.col(label_col).cast("string"), count_col, "revenue"
        )
        for name, (label_col, count_col) in summary_columns.items()
    ]
    return reduce(DataFrame.union, summaries).toDF(
        "table_name", "label", "transactions", "revenue"
    )


def compact_lake_table(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append quarterly loads to a month-partitioned table, compact it, and return monthly stats."""
    lake = Lake.open(spark, lake_root)
    achats = read_input(spark, data_dir, "lake_achats")
    table = lake.table(SILVER, "loaded_purchases")
    load_quarter = F.trunc(truncate_to_day("loaded_at"), "quarter")
    quarters = (
        achats.select(load_quarter, F.last_day(F.add_months(load_quarter, 2)))
        .distinct()
        .collect()
    )
    for start, end in sorted(quarters) or [(None, None)]:
        batch_df = filter_date_range(achats, "loaded_at", start, end)
        incremental.append_by_month(table.once(f"load {start}", 1), batch_df)

    def compute_monthly_stats(file_count_col: str, *measures: Column) -> DataFrame:
        facts = star.as_facts(table.read()).withColumn("file", F.input_file_name())
        return facts.groupBy("year_month").agg(
            *measures, F.count_distinct("file").alias(file_count_col)
        )

    before_df = stage(compute_monthly_stats("files_before"))
    maintain(lake, [f"{SILVER}/loaded_purchases"])
    load_count = F.size(F.collect_set(load_quarter)).cast("bigint").alias("loads")
    after_df = compute_monthly_stats(
        "files_after", F.count("*").alias("row_count"), sum_revenue(), load_count
    )
    return after_df.join(before_df, "year_month").select(
        "year_month", "row_count", "revenue", "loads", "files_before", "files_after"
    )


def refresh_daily_incrementally(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Update the daily aggregate table with newly loaded rows, and return the changes per day.

    If the table does not exist, it is initialized from the rows loaded before `first_load_until`.
    """
    table = Lake.open(spark, lake_root).table(GOLD, "daily_sums")
    achats = read_input(spark, data_dir, "lake_achats")
    if not table.exists():
        initial_df = achats.filter(F.col("loaded_at") < time_literal(first_load_until))
        incremental.update_daily(table, initial_df)
    return incremental.update_daily(table, achats)


def backfill_fact_months(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    months: Sequence[str] = ("2024-11", "2024-12"),
) -> DataFrame:
    """Deduplicate the given monthly purchase partitions, and return totals for all months.

    If the table does not exist, it is initialized from the full purchase history.
    """
    table = Lake.open(spark, lake_root).table(GOLD, "purchases_by_month")
    if not table.exists():
        incremental.store_by_month(table, read_input(spark, data_dir, "lake_achats"))
    return (
        incremental.backfill_months(table, months)
        .groupBy("year_month")
        .agg(F.count("*").alias("row_count"), sum_revenue())
        .withColumn("rebuilt", F.col("year_month").isin(*months))
    )


def client_version_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity period (SCD Type 2)."""
    history = incremental.build_version_history(
        read_input(spark, data_dir, "lake_clients")
    )
    return _write_gold_table(history, "client_history", lake_root)


def _write_gold_table(df: DataFrame, name: str, lake_root: str | None) -> DataFrame:
    return Lake.open(df.sparkSession, lake_root).table(GOLD, name).replace(df)

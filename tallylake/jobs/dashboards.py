"""Jobs that compute dashboard panels for the default view and for saved filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.jobs.common import (
    WRITE_TIME,
    compute_country_revenue,
    read_customers,
    read_facts,
    facts_with_country,
)
from tallylake.operators import star
from tallylake.operators.staging import checkpoint, stage
from tallylake.plans.gold import build_summary_tables
from tallylake.plans.publish import APPEND, import_store, publish, typed_documents
from tallylake.reports import dashboard, selections
from tallylake.session import run_in_parallel
from tallylake.sources.inputs import read_input
from tallylake.sources.lake import GOLD, Lake, write_tables


def dashboard_default_view(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    countries: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
) -> DataFrame:
    """Compute all panel metrics for the default view or the given filters."""
    facts_df = read_facts(spark, data_dir)
    aggregates = {
        key: facts_df.groupBy(key).agg(*star.additive_sums())
        for key in ("id_client", "date")
    }
    sums = run_in_parallel(
        spark, {key: partial(checkpoint, df) for key, df in aggregates.items()}
    )
    customer_count = sums["id_client"].agg(F.count("id_client")).scalar()
    sums_with_country_df = sums["id_client"].join(
        read_customers(spark, data_dir, "pays"), "id_client"
    )
    tables = {
        "fact_purchases": facts_df,
        "kpis": star.kpis_from_sums(sums["date"]).withColumn(
            "unique_customers", customer_count
        ),
        "agg_daily": sums["date"],
        "revenue_by_country": star.roll_up_sums(sums_with_country_df, "pays"),
    }
    return dashboard.stack_panels(
        dashboard.build_panels(tables, start, end, countries, products)
    )


def dashboard_from_aggregates(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
) -> DataFrame:
    """Build the unfiltered dashboard from only the five aggregate tables.

    The aggregates are first published in append mode for two consecutive nightly runs.
    """
    lake = Lake.open(spark, lake_root)
    tasks = {
        "sums": lambda: stage(
            star.day_country_sums(facts_with_country(spark, data_dir))
        ),
        "products": lambda: stage(star.stats_by_product(read_facts(spark, data_dir))),
    }
    sums_df, product_stats_df = run_in_parallel(spark, tasks).values()
    aggregates = {
        name: df
        for name, df in build_summary_tables(sums_df).items()
        if name != "dim_date"
    }
    table_names = list(
        write_tables(aggregates | {"stats_by_product": product_stats_df}, lake, GOLD)
    )
    for publish_time in (written_at - timedelta(1), written_at):
        publish(lake, table_names, publish_time, APPEND)
    unfiltered_panels = dashboard.build_dashboard(lake, countries=[], products=[])
    return dashboard.stack_panels(
        unfiltered_panels, dashboard.FIGURE_PANELS + dashboard.OPTION_PANELS
    )


def dashboard_served_view(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute all panel metrics from the serving store instead of the purchase history."""
    lake = Lake.open(spark, lake_root)
    import_store(lake, docs=read_input(spark, data_dir, "served_docs"))
    return dashboard.stack_panels(dashboard.build_dashboard(lake))


def dashboard_fallback_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs, unique customers and date picker bounds directly from the fact table."""
    return dashboard.kpis_from_fact(read_facts(spark, data_dir))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country and product filter options, flagging those selected by default."""
    return dashboard.option_list(
        read_facts(spark, data_dir), read_customers(spark, data_dir, "pays")
    )


def dashboard_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered monthly revenue series from the latest served document for each month."""
    docs_df = read_input(spark, data_dir, "served_docs")
    return dashboard.monthly_series(typed_documents(docs_df, "agg_monthly")).select(
        "month_start", "place", "revenue"
    )


def dashboard_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent purchases with the customer's country."""
    return dashboard.recent_transactions(
        read_facts(spark, data_dir), read_customers(spark, data_dir, "pays")
    )


def dashboard_revenue_trend(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compute daily revenue per saved filter, using the gold `agg_daily` table if it exists."""
    daily_table = Lake.open(spark, lake_root).table(GOLD, "agg_daily")
    agg_daily_df = daily_table.read() if daily_table.exists() else None
    daily_revenue_df = dashboard.daily_revenue(
        agg_daily_df, read_facts(spark, data_dir)
    )
    return selections.trend_per_selection(
        daily_revenue_df, _read_saved_filters(spark, data_dir)
    )


def dashboard_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue for each saved filter."""
    by_country_df = compute_country_revenue(spark, data_dir)
    return selections.countries_per_selection(
        by_country_df, _read_saved_filters(spark, data_dir)
    )


def dashboard_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue for each saved filter."""
    by_product_df = star.revenue_by_product(read_facts(spark, data_dir))
    return selections.products_per_selection(
        by_product_df, _read_saved_filters(spark, data_dir)
    )


def dashboard_cross_filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each saved filter, combining its date, country and product conditions."""
    customers_df = read_customers(spark, data_dir, "pays")
    return selections.kpis_per_selection(
        read_facts(spark, data_dir), customers_df, _read_saved_filters(spark, data_dir)
    )


def _read_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dashboard_filters")

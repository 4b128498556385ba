"""Jobs that analyse revenue, products and customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs.common import read_customers, read_facts, facts_with_country
from tallylake.operators import star
from tallylake.operators.sampling import stratified_sample
from tallylake.reports import baskets, estimates, identity, revenue
from tallylake.reports import customers as buyers
from tallylake.sources.inputs import read_input
from tallylake.sources.lake import GOLD, Lake


def revenue_by_country_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by each customer's known country as of the purchase time."""
    customer_history_df = read_input(spark, data_dir, "lake_clients")
    return revenue.revenue_by_residence(
        read_facts(spark, data_dir), customer_history_df
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full cube of revenue, transactions and customers by month, country and product."""
    return revenue.sales_cube(facts_with_country(spark, data_dir))


def country_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and its growth rate by country and ISO week."""
    return revenue.weekly_growth_by_country(facts_with_country(spark, data_dir))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with moving average, year-to-date and prior-year metrics."""
    return revenue.rolling_revenue(star.agg_daily(read_facts(spark, data_dir)))


def top_products_per_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per country and month."""
    return revenue.best_products_by_country_month(facts_with_country(spark, data_dir))


def product_price_trends(
    spark: SparkSession, data_dir: str, origin: date = date(2024, 1, 1)
) -> DataFrame:
    """Fit a linear trend to each product's purchase amounts, with the intercept at `origin`."""
    return revenue.price_trends(read_facts(spark, data_dir), origin)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that customers repeatedly buy on the same day, with their lift."""
    return baskets.product_affinities(read_facts(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lifetime purchases per known customer, including customers with no purchases."""
    return buyers.lifetime_summary(
        read_facts(spark, data_dir), read_customers(spark, data_dir, "pays")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.rfm_scores(read_facts(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each sign-up month cohort."""
    signups_df = read_customers(spark, data_dir, "date_inscription")
    return buyers.cohort_retention(read_facts(spark, data_dir), signups_df)


def customer_purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each customer's purchases, with time since the previous one and cumulative spend."""
    return buyers.purchase_sequence(read_facts(spark, data_dir))


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue to measure revenue concentration."""
    return buyers.revenue_concentration(read_facts(spark, data_dir))


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: same-country customers with names within edit distance 1."""
    return identity.similar_names(read_customers(spark, data_dir, "nom", "pays"))


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs into households by email addresses shared across record versions."""
    return identity.identity_clusters(read_input(spark, data_dir, "lake_clients"))


def approx_product_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts per product."""
    return estimates.product_percentiles(read_facts(spark, data_dir))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write customer sketches by month and country, and estimate all distinct counts from them."""
    sketches_df = estimates.customer_sketches(facts_with_country(spark, data_dir))
    stored_df = (
        Lake.open(spark, lake_root)
        .table(GOLD, "customer_sketches")
        .replace(sketches_df)
    )
    return estimates.customers_from_sketches(stored_df)


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over a trailing 30-day window for each day."""
    return estimates.rolling_active_customers(read_facts(spark, data_dir))


def sample_purchases_by_country(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted sample of purchases, stratified by country."""
    return stratified_sample(
        facts_with_country(spark, data_dir).drop("date"), "pays", one_in, seed
    )

"""Queries for the dashboard panels.

Each panel uses a precomputed aggregate when available and falls back to the purchase fact table.
Each filter applies only to its own panel: dates to the daily trend, countries to the country
ranking, and products to the product ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.amounts import (
    finite_or_null,
    or_zero,
    round_to_cents,
    sum_or_zero,
)
from tallylake.functions.text import format_amount
from tallylake.functions.times import truncate_to_day, month_start, utc_now, year_month
from tallylake.operators import star
from tallylake.operators.keyed import latest_per_key
from tallylake.operators.ordered import with_window_columns, row_number
from tallylake.operators.rows import drop_missing, filter_date_range, filter_in
from tallylake.operators.staging import checkpoint, stage
from tallylake.plans.publish import get_current_facts, get_write_order_columns
from tallylake.plans.serving import (
    ENDPOINTS,
    MONITORED_ENDPOINTS,
    freshness_report,
    union_write_timestamps,
)
from tallylake.schemas import ACHAT_COLUMNS
from tallylake.sources.lake import SERVING, Lake, MissingTableError, read_tables

DEFAULT_CHOICES = 5
TOP_PRODUCTS = 20
RECENT_TRANSACTIONS = 100

FIGURE_PANELS = ("kpi", "daily", "monthly", "country", "product", "recent")
OPTION_PANELS = ("country_option", "product_option")

KPI_TILES = (
    "total_revenue",
    "total_transactions",
    "avg_order_value",
    "unique_customers",
)

Choices = Collection[str] | None


def build_dashboard(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    countries: Choices = None,
    products: Choices = None,
    now: datetime | None = None,
) -> dict[str, DataFrame]:
    """Build the panels and the `freshness` report from the available serving tables.

    Metrics and purchases are deduplicated to their latest document, so republishing does not
    change the results.
    """
    serving_tables = read_tables(
        lake, SERVING, [ENDPOINTS[name] for name in MONITORED_ENDPOINTS]
    )
    if not serving_tables:
        raise MissingTableError(f"Nothing has been published in {lake.root}")
    now, tables = now or utc_now(), dict(serving_tables)
    if (facts := tables.pop("fact_purchases", None)) is not None:
        tables = {name: df for name, df in tables.items() if not df.isEmpty()}
        tables["fact_purchases"] = stage(get_current_facts(facts))
    if "kpis" in tables:
        tables["kpis"] = kpi_snapshot(tables["kpis"])
    return {
        "freshness": freshness_report(union_write_timestamps(serving_tables), now, now),
        **build_panels(tables, start, end, countries, products),
    }


def build_panels(
    tables: Mapping[str, DataFrame],
    start: date | None = None,
    end: date | None = None,
    countries: Choices = None,
    products: Choices = None,
) -> dict[str, DataFrame]:
    """Build the `FIGURE_PANELS`, the `OPTION_PANELS` and the date picker `bounds`, keyed by name.

    `tables` holds gold tables or their serving collections. A panel is omitted if both its
    aggregate and `fact_purchases` are missing. For `countries` and `products`, `None` applies the
    default selection and an empty list disables the filter.
    """
    facts, panels = tables.get("fact_purchases"), {}

    def get_aggregate(
        name: str, key: str, fallback: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        if name in tables:
            return latest_revenue(tables[name], key)
        return None if facts is None else fallback(facts)

    if "kpis" in tables or facts is not None:
        panels["kpi"] = tables["kpis"] if "kpis" in tables else kpis_from_fact(facts)
        if facts is not None and "unique_customers" not in panels["kpi"].columns:
            customer_count = unique_customers(facts).scalar()
            panels["kpi"] = panels["kpi"].withColumn("unique_customers", customer_count)
    if (daily := get_aggregate("agg_daily", "date", star.agg_daily)) is not None:
        panels["bounds"] = date_bounds(daily, facts)
        panels["daily"] = revenue_trend(daily, facts, start, end)
        panels["monthly"] = monthly_series(star.monthly_revenue(daily))
    if "agg_monthly" in tables:
        panels["monthly"] = monthly_series(tables["agg_monthly"])
    if (
        revenue_df := get_aggregate(
            "revenue_by_country", "pays", star.revenue_by_country
        )
    ) is not None:
        selected_df = (
            default_selection(revenue_df, "pays") if countries is None else revenue_df
        )
        panels["country"] = top_countries(selected_df, countries)
        panels["country_option"] = _build_options(revenue_df, "pays")
    if (
        revenue_df := get_aggregate(
            "stats_by_product", "produit", star.revenue_by_product
        )
    ) is not None:
        selected_df = (
            default_selection(revenue_df, "produit") if products is None else revenue_df
        )
        panels["product"] = top_products(selected_df, products)
        panels["product_option"] = _build_options(revenue_df, "produit")
    if facts is not None:
        panels["recent"] = recent_transactions(facts)
    return panels


def stack_panels(
    panels: Mapping[str, DataFrame], names: Sequence[str] = FIGURE_PANELS
) -> DataFrame:
    """Union the available panels in `names` into rows of `panel`, `place`, `label`, `figure`."""
    panel_dfs = dict(panels)
    if "kpi" in panel_dfs:
        tiles = [
            F.struct(
                F.lit(position), F.lit(name), F.col(name).cast("double").alias("value")
            )
            for position, name in enumerate(KPI_TILES, 1)
            if name in panel_dfs["kpi"].columns
        ]
        panel_dfs["kpi"] = (
            panel_dfs["kpi"]
            .select(F.inline(F.array(*tiles)))
            .toDF("place", "tile", "value")
        )
    panel_columns = {
        "kpi": (F.col("tile"), "value"),
        "daily": (F.col("date"), "revenue"),
        "monthly": (year_month("month_start"), "revenue"),
        "country": (F.col("pays"), "revenue"),
        "product": (F.col("produit"), "revenue"),
        "recent": (F.col("id_achat"), "montant"),
        "country_option": (F.col("pays"), F.col("is_default").cast("double")),
        "product_option": (F.col("produit"), F.col("is_default").cast("double")),
    }
    projected_dfs = [
        panel_dfs[panel].select(F.lit(panel), "place", label.cast("string"), metric)
        for panel, (label, metric) in panel_columns.items()
        if panel in panel_dfs and panel in names
    ]
    return reduce(DataFrame.union, projected_dfs).toDF(
        "panel", "place", "label", "figure"
    )


def latest_revenue(df: DataFrame, key: str) -> DataFrame:
    """Return the latest `revenue` for each key, deduplicating repeated publishes.

    Rows from the same publish are summed, because trimming may have produced duplicate keys.
    """
    df, order_columns = drop_missing(df, [key]), get_write_order_columns(df)
    if order_columns:
        revenue_per_write = df.groupBy(key, *order_columns).agg(
            F.sum("revenue").alias("revenue")
        )
        df = latest_per_key(revenue_per_write, [key], order_columns)
    return df.select(key, "revenue")


def kpi_snapshot(served_kpis: DataFrame) -> DataFrame:
    """Return the latest KPI document with formatted amounts. Missing metrics default to zero."""
    sort_order = [
        F.desc_nulls_last(name) for name in get_write_order_columns(served_kpis)
    ]
    latest_kpis = (
        served_kpis.orderBy(*sort_order) if sort_order else served_kpis
    ).limit(1)

    def get_metric(name: str, type_name: str) -> Column:
        value = finite_or_null(name) if name in latest_kpis.columns else F.lit(None)
        return or_zero(value.try_cast(type_name)).alias(name)

    return latest_kpis.select(
        get_metric("total_revenue", "double"),
        get_metric("total_transactions", "bigint"),
        get_metric("avg_order_value", "double"),
    ).withColumns(
        {
            "revenue_text": format_amount("total_revenue"),
            "average_text": format_amount("avg_order_value"),
        }
    )


def kpis_from_fact(facts: DataFrame) -> DataFrame:
    """Compute the KPI tiles and date bounds in a single pass over the fact table.

    Unlike in the gold table, the denominator of the average includes rows with a null amount.
    """
    return facts.agg(
        sum_or_zero("montant").alias("total_revenue"),
        F.count("*").alias("total_transactions"),
        or_zero(F.try_divide(F.sum("montant"), F.count("*"))).alias("avg_order_value"),
        F.count_distinct("id_client").alias("unique_customers"),
        *_date_bound_aggregates(),
    )


def unique_customers(facts: DataFrame) -> DataFrame:
    """Return one row with the exact distinct customer count, including unknown customers."""
    return facts.agg(F.count_distinct("id_client").alias("unique_customers"))


def date_bounds(daily: DataFrame | None, facts: DataFrame) -> DataFrame:
    """Return one row with `first_day` and `last_day` from `daily`, falling back to `facts`."""
    return (facts if daily is None else daily).agg(*_date_bound_aggregates())


def daily_revenue(daily: DataFrame | None, facts: DataFrame) -> DataFrame:
    """Return `date` and `revenue` from `daily`, falling back to `facts`."""
    revenue_by_day = (
        star.agg_daily(facts) if daily is None else latest_revenue(daily, "date")
    )
    return revenue_by_day.select(truncate_to_day("date").alias("date"), "revenue")


def revenue_trend(
    daily: DataFrame | None,
    facts: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return daily revenue from `start` to `end`, sorted by date."""
    return sort_by_time(
        filter_date_range(daily_revenue(daily, facts), "date", start, end), "date"
    )


def monthly_series(monthly: DataFrame) -> DataFrame:
    """Return `month_start` and `revenue` sorted by month, dropping rows without a valid month."""
    months = monthly.select(
        month_start("year_month").alias("month_start"),
        "revenue",
        *get_write_order_columns(monthly),
    )
    return sort_by_time(latest_revenue(months, "month_start"), "month_start")


def sort_by_time(series: DataFrame, column: str) -> DataFrame:
    """Sort a series with one row per period chronologically and add the row number as `place`."""
    return _with_row_number(series, [F.asc_nulls_last(column)])


def filter_options(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-missing values of `column` for use as filter options."""
    return drop_missing(df, [column]).select(column).distinct()


def default_selection(
    options: DataFrame, column: str, n: int = DEFAULT_CHOICES
) -> DataFrame:
    """Return the first `n` options sorted by name. Expects one row per option."""
    return drop_missing(options, [column]).orderBy(column).limit(n)


def option_list(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """List the countries and products with purchases, ranked by name, and flag the defaults."""
    buyers = customers.join(
        filter_options(facts, "id_client"), "id_client", "left_semi"
    )
    countries, products = (
        filter_options(df, name).select(F.lit(name), name).toDF("dimension", "choice")
        for df, name in ((buyers, "pays"), (facts, "produit"))
    )
    options = checkpoint(countries.union(products))
    return with_window_columns(
        options, ["dimension"], ["choice"], place=row_number()
    ).withColumns(
        {
            "place": F.col("place").cast("int"),
            "is_default": F.col("place") <= DEFAULT_CHOICES,
        }
    )


def revenue_desc_order(tie_break: str) -> list[Column]:
    """Return the sort order for rankings: revenue rounded to cents descending, then `tie_break`."""
    return [round_to_cents("revenue").desc(), F.col(tie_break)]


def top_countries(by_country: DataFrame, selected: Choices = None) -> DataFrame:
    """Rank all selected countries by revenue."""
    filtered_df = filter_in(by_country, "pays", selected).select("pays", "revenue")
    return _with_row_number(filtered_df, revenue_desc_order("pays"))


def top_products(
    by_product: DataFrame, selected: Choices = None, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `n` selected products, ranked by revenue."""
    sort_order = revenue_desc_order("produit")
    filtered_df = filter_in(by_product, "produit", selected).select(
        "produit", "revenue"
    )
    return _with_row_number(filtered_df.orderBy(*sort_order).limit(n), sort_order)


def recent_transactions(
    facts: DataFrame, customers: DataFrame | None = None, n: int = RECENT_TRANSACTIONS
) -> DataFrame:
    """Return the latest `n` purchases, then look up their countries if `customers` is given."""
    sort_order = [
        F.desc_nulls_last(name)
        for name in ("date_achat", "id_achat", "montant", "id_client", "produit")
    ]
    latest_df = facts.orderBy(*sort_order).limit(n)
    if customers is not None:
        # Both broadcasts hold at most n rows.
        latest_df = checkpoint(latest_df)
        buyers = customers.join(F.broadcast(latest_df), "id_client", "left_semi")
        latest_df = latest_df.join(
            F.broadcast(buyers.select("id_client", "pays")), "id_client", "left"
        )
    output_columns = [
        name for name in (*ACHAT_COLUMNS, "pays") if name in latest_df.columns
    ]
    return _with_row_number(
        latest_df.select(*output_columns, truncate_to_day("date_achat").alias("date")),
        sort_order,
    )


def _build_options(df: DataFrame, column: str) -> DataFrame:
    """Sort filter options by name and flag the defaults. Expects one row per option."""
    options = _with_row_number(df.select(column), [F.col(column)])
    return options.withColumn("is_default", F.col("place") <= DEFAULT_CHOICES)


def _with_row_number(panel_df: DataFrame, sort_order: Sequence[Column]) -> DataFrame:
    """Add the row number as `place`.

    The window is unpartitioned, so the input must already be aggregated or limited to display size.
    """
    return panel_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def _date_bound_aggregates() -> list[Column]:
    return [
        truncate_to_day(F.min("date")).alias("first_day"),
        truncate_to_day(F.max("date")).alias("last_day"),
    ]

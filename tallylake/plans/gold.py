"""Gold layer: build and write the star schema."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import sum_or_zero
from tallylake.operators import star
from tallylake.schemas import ACHATS, CLIENTS, GOLD_TABLES
from tallylake.session import run_in_parallel
from tallylake.sources.exports import write_csv
from tallylake.sources.lake import EXPORTS, GOLD, SILVER, WORK, Lake, write_tables

DAY_COUNTRY_SUMS = "day_country_sums"

# Candidate names for a gold table's revenue column.
_REVENUE_COLUMNS = ("montant", "revenue", "total_revenue")


def run_gold(
    lake: Lake,
    clients: str | DataFrame = CLIENTS,
    achats: str | DataFrame = ACHATS,
    fact_by_day: bool = False,
) -> DataFrame:
    """Overwrite the eight gold tables and return their manifest.

    `clients` and `achats` are silver table names or typed DataFrames. `fact_by_day` partitions the
    fact table by `date`, which is worthwhile once each day has enough data to fill whole files.
    """
    list(run_gold_steps(lake, clients, achats, fact_by_day))
    return build_gold_manifest(lake)


def run_gold_steps(
    lake: Lake,
    clients: str | DataFrame = CLIENTS,
    achats: str | DataFrame = ACHATS,
    fact_by_day: bool = False,
) -> Iterator[str]:
    """Write the gold tables in three steps, yielding each step's name as it completes.

    Five tables derive from the sums by day and country, computed in one scan of the fact table.
    """
    clients, achats = (
        lake.read(SILVER, t) if isinstance(t, str) else t for t in (clients, achats)
    )
    write_tables({"dim_client": lambda: star.dim_client(clients)}, lake, GOLD)
    yield "gold customers"

    def write_fact_and_sums() -> None:
        customers = lake.read(GOLD, "dim_client")
        fact_builders = {
            "fact_purchases": lambda: star.fact_purchases(achats, customers)
        }
        write_tables(
            fact_builders,
            lake,
            GOLD,
            {"fact_purchases": ["date"]} if fact_by_day else None,
        )
        sums = star.day_country_sums(lake.read(GOLD, "fact_purchases"))
        lake.table(WORK, DAY_COUNTRY_SUMS).replace(sums)

    product_builders = {
        "stats_by_product": lambda: star.stats_by_product(star.as_facts(achats))
    }
    run_in_parallel(
        lake.spark,
        {
            "fact": write_fact_and_sums,
            "products": partial(write_tables, product_builders, lake, GOLD),
        },
    )
    yield "gold fact"
    write_tables(build_summary_tables(lake.read(WORK, DAY_COUNTRY_SUMS)), lake, GOLD)
    yield "gold totals"


def build_summary_tables(sums: DataFrame) -> dict[str, DataFrame]:
    """Build the gold tables derived from the sums by day and country, keyed by table name."""
    daily = star.roll_up_sums(sums, "date")
    by_country = star.roll_up_sums(sums, "pays")
    return {
        "kpis": star.kpis_from_sums(sums),
        "agg_daily": daily,
        "agg_monthly": star.agg_monthly(daily),
        "dim_date": star.dim_date(sums, "date"),
        "revenue_by_country": by_country.select("pays", "revenue", "transactions"),
    }


def build_gold_manifest(lake: Lake) -> DataFrame:
    """Return the control totals (row count and revenue) and location of each stored gold table."""
    tables = {name: lake.table(GOLD, name) for name in GOLD_TABLES}
    totals = [_control_totals(name, t.read(), t.location) for name, t in tables.items()]
    return reduce(DataFrame.union, totals)


def export_gold(lake: Lake) -> DataFrame:
    """Export every gold table as CSV and return control totals computed from the exported files."""

    def export_table(name: str) -> DataFrame:
        location = f"{lake.root}/{EXPORTS}/{name}_csv"
        return _control_totals(
            name, write_csv(lake.read(GOLD, name), location), location
        )

    totals = run_in_parallel(
        lake.spark, {name: partial(export_table, name) for name in GOLD_TABLES}
    )
    return reduce(DataFrame.union, totals.values())


def _control_totals(table_name: str, df: DataFrame, location: str) -> DataFrame:
    revenue_column = next(
        (column for column in _REVENUE_COLUMNS if column in df.columns), None
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        (
            sum_or_zero(revenue_column)
            if revenue_column
            else F.lit(None).cast("double")
        ).alias("revenue"),
        F.lit(location).alias("location"),
    )

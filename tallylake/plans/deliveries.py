"""Incremental updates to the stored star schema, one batch at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators import star
from tallylake.operators.cleaning import clean_achats, clean_clients
from tallylake.operators.joins import flag_possible_matches, lookup_join
from tallylake.operators.keyed import upsert_by_key
from tallylake.operators.staging import stage, stage_scope
from tallylake.plans.gold import DAY_COUNTRY_SUMS, build_summary_tables
from tallylake.plans.incremental import merge_into, filter_by_batch_range
from tallylake.schemas import ACHAT_COLUMNS, ACHATS, CLIENTS
from tallylake.session import run_in_parallel
from tallylake.sources.lake import GOLD, WORK, Lake, write_tables


def apply_delivery(
    lake: Lake, delivery_id: str, raw_clients: DataFrame, raw_achats: DataFrame
) -> None:
    """Clean a batch of new and corrected records and apply it to all gold tables.

    Customers are upserted into the dimension, each purchase replaces all facts with its id, and
    every fact gets its customer's current country. Only affected files, days and products are
    rewritten. The call is idempotent per `delivery_id`: a failed batch resumes, and a completed
    batch is a no-op.
    """
    lake = lake.once("delivery", delivery_id)
    cleaning_tasks = {
        CLIENTS: lambda: stage(star.dim_client(clean_clients(raw_clients))),
        ACHATS: lambda: stage(
            star.as_facts(clean_achats(raw_achats).select(*ACHAT_COLUMNS))
        ),
    }
    with stage_scope():
        customers, purchases = run_in_parallel(lake.spark, cleaning_tasks).values()
        fact_table = lake.table(GOLD, "fact_purchases")
        dim_table = lake.table(GOLD, "dim_client")
        change_detection_tasks = {
            "id_achat": lambda: stage(_find_replaced_ids(fact_table.read(), purchases)),
            "id_client": lambda: stage(
                _find_country_changes(fact_table.read(), customers)
            ),
        }
        replaced_ids, country_changes = run_in_parallel(
            lake.spark, change_detection_tasks
        ).values()
        find_affected = partial(
            _find_affected_facts, replaced=replaced_ids, moved=country_changes
        )

        # Persist the affected groups first: the old facts may be gone when a failed batch resumes.
        affected_rows = find_affected(fact_table.read()).unionByName(
            purchases, allowMissingColumns=True
        )
        affected_groups = lake.table(WORK, "touched").replace(
            affected_rows.select("date", "produit").distinct()
        )
        upsert = partial(upsert_by_key, key="id_client")
        current_customers = merge_into(dim_table, customers, ["id_client"], upsert)

        def apply_changes(stored: DataFrame) -> DataFrame:
            # Unchanged facts in a rewritten file are copied without a shuffle. They end up in
            # separate files from the batch's rows, which most later corrections target.
            stored = flag_possible_matches(
                stored, replaced_ids, "id_achat", "_replaced"
            )
            stored = flag_possible_matches(
                stored, country_changes, "id_client", "_moved"
            )
            may_change = F.col("_replaced") | F.col("_moved")
            retained = lookup_join(
                stored.filter(may_change), replaced_ids, ["id_achat"], "left_anti"
            )
            merged = retained.select(*purchases.columns).union(purchases)
            updated_facts = star.fact_purchases(
                merged, current_customers
            ).sortWithinPartitions("id_achat")
            return updated_facts.union(
                stored.filter(~may_change).select(*updated_facts.columns)
            )

        _update_aggregates(
            lake, fact_table.rewrite(find_affected, apply_changes), affected_groups
        )


def _find_replaced_ids(stored: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the purchase ids present in both the stored facts and the batch."""
    candidate_ids = filter_by_batch_range(
        stored.select("id_achat"), purchases, "id_achat"
    )
    return _join_with_prefilter(
        candidate_ids, purchases.select("id_achat"), "id_achat"
    ).distinct()


def _find_country_changes(stored: DataFrame, customers: DataFrame) -> DataFrame:
    """Return batch customers whose `new_pays` differs from the country on any of their facts."""
    new_countries = customers.select("id_client", F.col("pays").alias("new_pays"))
    stored_countries = _apply_bloom_filter(
        stored.select("id_client", "pays"), new_countries, "id_client"
    ).distinct()
    return (
        stored_countries.join(new_countries, "id_client")
        .filter(_has_country_changed())
        .drop("pays")
        .distinct()
    )


def _find_affected_facts(
    stored: DataFrame, replaced: DataFrame, moved: DataFrame
) -> DataFrame:
    stale_facts = (
        _join_with_prefilter(stored, moved, "id_client")
        .filter(_has_country_changed())
        .drop("new_pays")
    )
    return _join_with_prefilter(stored, replaced, "id_achat").unionByName(stale_facts)


def _join_with_prefilter(stored: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return lookup_join(_apply_bloom_filter(stored, lookup, key), lookup, [key], "inner")


def _apply_bloom_filter(stored: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return (
        flag_possible_matches(stored, lookup, key, "_may").filter("_may").drop("_may")
    )


def _has_country_changed() -> Column:
    return ~F.col("pays").eqNullSafe(F.col("new_pays"))


def _update_aggregates(
    lake: Lake, facts: DataFrame, affected_groups: DataFrame
) -> None:
    # Distinct dates are few enough to collect, and a literal filter lets the scan skip other days.
    days = [
        day
        for (day,) in affected_groups.select(F.col("date").cast("string"))
        .distinct()
        .collect()
    ]
    is_affected_day = F.col("date").isNull() | F.col("date").isin(
        [F.lit(day).cast("date") for day in days if day]
    )
    sums_table = lake.table(WORK, DAY_COUNTRY_SUMS)
    stats_table = lake.table(GOLD, "stats_by_product")
    products = affected_groups.select("produit").distinct()

    def update_sums() -> None:
        recomputed = star.day_country_sums(facts.filter(is_affected_day))
        updated_sums = sums_table.replace(
            sums_table.read().filter(~is_affected_day).union(recomputed)
        )
        write_tables(build_summary_tables(updated_sums), lake, GOLD)

    def update_stats() -> None:
        recomputed = star.stats_by_product(
            lookup_join(facts, products, ["produit"], "left_semi")
        )
        stats_table.replace(
            lookup_join(stats_table.read(), products, ["produit"], "left_anti").union(
                recomputed
            )
        )

    run_in_parallel(lake.spark, {"sums": update_sums, "stats": update_stats})

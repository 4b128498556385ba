"""Jobs that publish to the serving store, read from it and analyze its API responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import truncate_to_day, time_literal
from tallylake.jobs.common import (
    FIRST_LOAD_UNTIL,
    READ_TIME,
    VIEW_TIME,
    WRITE_TIME,
    read_customers,
    read_facts,
    facts_with_country,
)
from tallylake.operators import star
from tallylake.plans import publish, serving
from tallylake.plans.declared import publish_uploads
from tallylake.plans.gold import run_gold
from tallylake.reports import responses
from tallylake.reports.dashboard import kpi_snapshot
from tallylake.reports.reconciliation import CHECKED_COLLECTIONS, reconcile
from tallylake.schemas import ACHAT_COLUMNS, GOLD_TABLES, SERVED_FIELDS, WRITTEN_AT
from tallylake.session import run_in_parallel
from tallylake.sources.inputs import read_input
from tallylake.sources.lake import SERVING, Lake

# Name-based inference would lose text values or pick the wrong key for returns, payments and stock.
DECLARED_TABLES = {
    "retours": publish.TableDeclaration("id_retour"),
    "paiements": publish.TableDeclaration("paiement_id", {"updated_by": "string"}),
    "stocks": publish.TableDeclaration(
        None, {"prepaid": "string", "releve_le": "timestamp_ntz", "poids": "double"}
    ),
}


def publish_gold_collections(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
    tables: Sequence[str] = GOLD_TABLES,
) -> DataFrame:
    """Build gold and publish it to the existing store: upsert customers, append other tables."""
    lake = Lake.open(spark, lake_root)
    read = partial(read_input, spark, data_dir)
    setup_tasks = {
        "gold": partial(run_gold, lake, read("lake_clients"), read("lake_achats")),
        "store": partial(
            publish.import_store, lake, read("served_clients"), read("served_docs")
        ),
    }
    run_in_parallel(spark, setup_tasks)
    return publish.publish(lake, tables, written_at, publish.APPEND)


def publish_upsert_clients(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
) -> DataFrame:
    """Upsert the customer dimension into the serving store, and return the collection."""
    lake = Lake.open(spark, lake_root)
    publish.import_store(lake, clients=read_input(spark, data_dir, "served_clients"))
    publish.publish_table(
        read_customers(spark, data_dir), lake, "dim_client", written_at
    )
    return lake.read(SERVING, "dim_client")


def publish_append_facts(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
) -> DataFrame:
    """Append the purchase fact table to the serving store, and return the collection."""
    lake = Lake.open(spark, lake_root)
    name = "fact_purchases"
    publish.import_store(
        lake, docs=read_input(spark, data_dir, "served_docs"), collections=[name]
    )
    facts = facts_with_country(spark, data_dir)
    publish.publish_table(facts, lake, name, written_at, publish.APPEND)
    return lake.read(SERVING, name).select(*ACHAT_COLUMNS, "pays", WRITTEN_AT)


def publish_replace_snapshot(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Overwrite the served daily aggregate with a new snapshot, and read it back.

    If the table does not exist, it is initialized with the nightly snapshot for `first_load_until`.
    """
    lake = Lake.open(spark, lake_root)
    name = "agg_daily"
    facts = read_facts(spark, data_dir)
    if not lake.table(SERVING, name).exists():
        initial_df = star.agg_daily(
            facts.filter(F.col("loaded_at") < time_literal(first_load_until))
        )
        initial_written_at = datetime.combine(first_load_until, written_at.time())
        publish.publish_table(
            initial_df, lake, name, initial_written_at, publish.REPLACE
        )
    publish.publish_table(
        star.agg_daily(facts), lake, name, written_at, publish.REPLACE
    )
    return lake.read(SERVING, name).withColumn("date", truncate_to_day("date"))


def publish_declared_tables(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    written_at: datetime = WRITE_TIME,
    declarations: Mapping[str, publish.TableDeclaration] = DECLARED_TABLES,
) -> DataFrame:
    """Publish uploaded returns, payments and stock using `declarations`; list the stored fields."""
    uploads = read_input(spark, data_dir, "source_files")
    return publish_uploads(
        uploads, Lake.open(spark, lake_root), declarations, written_at
    )


def reconcile_served_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find served revenue aggregates that are missing or do not match the served purchases."""
    docs = read_input(spark, data_dir, "served_docs")
    collection_names = ["fact_purchases", *CHECKED_COLLECTIONS]
    return reconcile(
        {name: publish.typed_documents(docs, name) for name in collection_names}
    )


def serving_remove_repeated_facts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate served purchases, keeping and returning the latest document for each."""
    lake = Lake.open(spark, lake_root)
    docs = read_input(spark, data_dir, "served_docs")
    publish.import_store(lake, docs=docs, collections=["fact_purchases"])
    return publish.deduplicate_served_facts(lake).select(
        "doc_id", "id_achat", "doc_json", WRITTEN_AT, F.col("_copies").alias("copies")
    )


def client_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers that the next publish would insert or update, and those no longer in gold."""
    served_df = read_input(spark, data_dir, "served_clients")
    return publish.get_pending_client_changes(
        read_customers(spark, data_dir), served_df
    )


def serve_endpoint_envelopes(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    api_time: datetime = READ_TIME,
) -> DataFrame:
    """Export all eight endpoints as JSON envelopes, and return a summary of each export."""
    lake = Lake.open(spark, lake_root)
    read = partial(read_input, spark, data_dir)
    publish.import_store(lake, read("served_clients"), read("served_docs"))
    return serving.serve_envelopes(lake, now=api_time)


def serve_dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with ISO timestamp strings and the collection's last write time."""
    return serving.serve_rows(read_input(spark, data_dir, "served_clients"))


def serve_fact_purchases(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the purchase endpoint's documents as typed rows with ISO timestamp strings."""
    lake = Lake.open(spark, lake_root)
    docs = read_input(spark, data_dir, "served_docs")
    publish.import_store(lake, docs=docs, collections=["fact_purchases"])
    return serving.scan_serving(lake, "fact_purchase")


def serve_kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest KPI document, and format its amounts for display."""
    return kpi_snapshot(
        publish.typed_documents(read_input(spark, data_dir, "served_docs"), "kpis")
    )


def serving_freshness_report(
    spark: SparkSession,
    data_dir: str,
    api_time: datetime = READ_TIME,
    now: datetime = VIEW_TIME,
) -> DataFrame:
    """Report the last write time and data age for each dashboard endpoint."""
    return serving.freshness_report(
        read_input(spark, data_dir, "served_docs"), api_time, now
    )


def decode_purchase_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful responses from the purchase endpoint into typed rows."""
    successful_df = read_input(spark, data_dir, "api_responses").filter(
        (F.col("endpoint") == "fact_purchase") & responses.is_successful()
    )
    fields = {
        name: SERVED_FIELDS["fact_purchases"][name] for name in (*ACHAT_COLUMNS, "pays")
    }
    return responses.parse_envelope(successful_df, "payload", fields).select(
        "response_id", "element_no", *fields, *responses.ENVELOPE_TIMES
    )


def response_freshness_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each captured response, and measure its server and client freshness lag."""
    return responses.response_lags(read_input(spark, data_dir, "api_responses")).select(
        "response_id",
        "endpoint",
        "outcome",
        "documents",
        "latest_written_at",
        "server_lag_s",
        "client_lag_s",
    )

"""Streaming ingestion into bronze, silver and serving tables, tolerating out-of-order data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.amounts import is_finite
from tallylake.operators.cleaning import validation_failure_reason, cast_achats
from tallylake.operators.keyed import latest_per_key, upsert_by_key
from tallylake.operators.rows import drop_missing, trim_strings
from tallylake.operators.staging import stage_unless_small
from tallylake.plans.bronze import get_quarantine_records
from tallylake.plans.incremental import merge_into
from tallylake.schemas import ACHAT_COLUMNS, CLIENT_ATTRIBUTES, KEY, SEQ, WRITTEN_AT
from tallylake.session import run_in_parallel
from tallylake.sources.lake import AUDIT, BRONZE, QUARANTINE, SERVING, SILVER, Lake
from tallylake.sources.uploads import is_well_formed, parse_upload_records
from tallylake.streaming.runner import start_foreach_batch_query

UPLOAD_RECORDS = "upload_records"
INGESTION_LOG = "ingestion_log"
VALID_ACHATS = "valid_achats"
INVALID_ACHATS = "invalid_achats"


def ingest_uploads(
    uploads: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append well-formed records to bronze, quarantine malformed ones and log per-file counts."""

    def apply_batch(batch: DataFrame, lake: Lake) -> None:
        records = stage_unless_small(parse_upload_records(batch))
        records_by_layer = {
            BRONZE: records.filter(is_well_formed()).drop("malformed"),
            QUARANTINE: get_quarantine_records(records, rejected_file=F.lit(False)),
        }
        writes = {
            layer: partial(lake.table(layer, UPLOAD_RECORDS).append, df)
            for layer, df in records_by_layer.items()
        }
        run_in_parallel(lake.spark, writes)
        # Write the audit log last, so it never reports records that were not stored.
        lake.table(AUDIT, INGESTION_LOG).append(
            records.groupBy("file_id", F.col("feed").alias("table_name")).agg(
                F.count_if(is_well_formed()).alias("records"),
                F.count_if("malformed").alias("malformed"),
            )
        )

    return start_foreach_batch_query(
        uploads, lake, "ingest_uploads", apply_batch, every
    )


def validate_achats(
    raw_achats: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid version of each purchase into silver and quarantine invalid records.

    Outliers are not filtered here because the thresholds depend on the whole table.
    """
    key, order_by = ["id_achat"], ["date_achat", SEQ]

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return latest_per_key(existing.unionByName(incoming), key, order_by)

    def apply_batch(batch: DataFrame, lake: Lake) -> None:
        reason = F.coalesce(
            validation_failure_reason(), F.when(~is_finite("montant"), "infinite")
        )
        validated = cast_achats(batch.withColumn("_raw", F.struct("*"))).withColumn(
            "reason", reason
        )
        invalid = validated.filter(F.col("reason").isNotNull()).select(
            "_raw.*", "reason"
        )
        valid = validated.filter(F.col("reason").isNull()).select(*ACHAT_COLUMNS, SEQ)
        silver_table = lake.table(SILVER, VALID_ACHATS)
        writes = {
            QUARANTINE: partial(lake.table(QUARANTINE, INVALID_ACHATS).append, invalid),
            SILVER: partial(merge_into, silver_table, valid, key, merge_latest),
        }
        run_in_parallel(lake.spark, writes)

    return start_foreach_batch_query(
        raw_achats, lake, "validate_achats", apply_batch, every
    )


def upsert_clients(
    versions: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert customer versions into the serving collection, timestamped with their load time.

    Each document stores its source `seq`, so a late-arriving version cannot overwrite a newer one.
    """

    def apply_batch(batch: DataFrame, lake: Lake) -> None:
        documents = trim_strings(drop_missing(batch, ["id_client"])).select(
            F.col("id_client").alias(KEY),
            *CLIENT_ATTRIBUTES,
            F.col("loaded_at").alias(WRITTEN_AT),
            F.col(SEQ).alias("_seq"),
        )
        upsert = partial(upsert_by_key, key=KEY, version="_seq")
        merge_into(lake.table(SERVING, "dim_client"), documents, [KEY], upsert)

    return start_foreach_batch_query(
        versions, lake, "upsert_clients", apply_batch, every
    )

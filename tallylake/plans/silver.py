"""Silver layer: clean bronze tables or individual uploads, then write and audit the results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero
from tallylake.functions.text import null_if_missing
from tallylake.operators.audits import cleaning_audit
from tallylake.operators.cleaning import clean_achats, clean_clients, clean_table
from tallylake.operators.keyed import deduplicate_rows
from tallylake.operators.rows import project
from tallylake.operators.staging import stage
from tallylake.plans.bronze import select_declared_columns
from tallylake.schemas import (
    ACHAT_COLUMNS,
    ACHATS,
    CLIENT_COLUMNS,
    CLIENTS,
    FEED_COLUMNS,
    REQUIRED_ACHAT_COLUMNS,
    SEQ,
)
from tallylake.session import run_in_parallel
from tallylake.sources.exports import write_csv
from tallylake.sources.lake import AUDIT, BRONZE, EXPORTS, SILVER, Lake, write_tables
from tallylake.sources.uploads import (
    OTHER_FEED,
    has_columns,
    is_well_formed,
    parse_upload_records,
)

log = logging.getLogger(__name__)


def store_silver(name: str, raw: DataFrame, lake: Lake) -> DataFrame:
    """Apply the cleaning rules for `name`, then overwrite and return its silver table.

    Input, output and remaining missing-value counts are logged and written to the audit table.
    """
    silver_df = lake.table(SILVER, name).replace(clean_table(name, raw))
    columns = FEED_COLUMNS.get(name) or [
        column for column in silver_df.columns if column != SEQ
    ]
    audit_df = cleaning_audit(raw, silver_df, columns).select(
        F.lit(name).alias("table_name"), "*"
    )
    report_df = lake.table(AUDIT, name).replace(audit_df)
    if log.isEnabledFor(logging.INFO):
        for row in report_df.collect():
            log.info("%s.%s: %d rows in, %d out, %d removed, %d values missing", *row)
    return silver_df


def run_silver(lake: Lake, tables: Sequence[str] = tuple(FEED_COLUMNS)) -> DataFrame:
    """Clean bronze tables into silver and return one audit row per table and column."""

    def clean_and_audit(name: str) -> DataFrame:
        audit_table = lake.table(AUDIT, name)
        if not audit_table.is_done():
            store_silver(name, lake.read(BRONZE, name), lake)
        return audit_table.read()

    audits = run_in_parallel(
        lake.spark, {name: partial(clean_and_audit, name) for name in tables}
    )
    return reduce(DataFrame.unionByName, audits.values())


def export_silver(
    lake: Lake, location: str | None = None, tables: Sequence[str] = tuple(FEED_COLUMNS)
) -> dict[str, DataFrame]:
    """Export silver tables as CSV to `<location>/<name>`, then read back and return each export.

    Feed exports include only their declared columns. `location` defaults to a path in the lake.
    """

    def export_table(name: str) -> DataFrame:
        silver_df = lake.read(SILVER, name).drop(SEQ)
        output_dir = location or f"{lake.root}/{EXPORTS}/{SILVER}"
        export_df = project(silver_df, FEED_COLUMNS.get(name, silver_df.columns))
        return write_csv(export_df, f"{output_dir}/{name}")

    return run_in_parallel(
        lake.spark, {name: partial(export_table, name) for name in tables}
    )


def has_required_columns() -> Column:
    """Check whether an upload's header has all the columns required to clean its feed."""
    return (
        F.when(F.col("feed") == CLIENTS, has_columns(CLIENT_COLUMNS))
        .when(F.col("feed") == ACHATS, has_columns(REQUIRED_ACHAT_COLUMNS))
        .otherwise(F.size("header") > 0)
    )


def clean_other_records(records: DataFrame) -> DataFrame:
    """Apply fallback cleaning per upload: drop empty records and deduplicate, keeping the first."""
    fields = F.transform("fields", lambda value: null_if_missing(value)).alias("fields")
    normalized_df = records.filter(is_well_formed()).select(
        "file_id", "record_no", "header", fields
    )
    non_empty_df = normalized_df.filter(
        F.exists("fields", lambda value: value.isNotNull())
    )
    return deduplicate_rows(non_empty_df, position="record_no")


def run_silver_per_upload(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Clean uploads independently, using per-file quartiles, and return one audit row for each.

    Rows are written with their `file_id` to one silver table per cleaner. A file missing a
    required column is reported as failed without blocking the other files.
    """
    records = stage(
        parse_upload_records(uploads).withColumn("accepted", has_required_columns())
    )

    def get_accepted_records(name: str) -> DataFrame:
        return records.filter(F.col("accepted") & (F.col("feed") == name))

    customers = select_declared_columns(get_accepted_records(CLIENTS), CLIENT_COLUMNS)
    purchases = select_declared_columns(get_accepted_records(ACHATS), ACHAT_COLUMNS)
    tasks = {
        "clients_uploads": partial(clean_clients, customers, per=["file_id"]),
        "achats_uploads": partial(clean_achats, purchases, per=["file_id"]),
        "other_uploads": partial(clean_other_records, get_accepted_records(OTHER_FEED)),
    }
    silver_dfs = {
        name: lake.read(SILVER, name) for name in write_tables(tasks, lake, SILVER)
    }
    return _audit_uploads(records, silver_dfs)


def _audit_uploads(
    records: DataFrame, silver_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    input_counts = records.groupBy("file_id", "feed", "accepted").agg(
        F.count_if(is_well_formed()).alias("rows_in"),
        F.count_if("malformed").alias("malformed"),
    )
    output_df = reduce(
        DataFrame.union, [df.select("file_id") for df in silver_dfs.values()]
    )
    output_counts = output_df.groupBy("file_id").agg(F.count("*").alias("kept"))
    metrics = {
        "rows_in": F.col("rows_in"),
        "rows_malformed": F.col("malformed"),
        "rows_out": or_zero("kept"),
        "rows_removed": F.col("rows_in") - or_zero("kept"),
    }
    return input_counts.join(output_counts, "file_id", "left").select(
        "file_id",
        F.when(F.col("feed") == OTHER_FEED, "generic")
        .otherwise(F.col("feed"))
        .alias("cleaner"),
        F.when(F.col("accepted"), "ok").otherwise("failed").alias("status"),
        *[
            F.when(F.col("accepted"), metric).alias(name)
            for name, metric in metrics.items()
        ],
    )

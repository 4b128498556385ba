"""Ingest a folder of CSV uploads with arbitrary schemas into the bronze and silver layers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero
from tallylake.functions.columns import deduplicate_column_names
from tallylake.operators.staging import stage
from tallylake.plans.bronze import get_quarantine_records
from tallylake.plans.silver import has_required_columns, store_silver
from tallylake.schemas import FEED_COLUMNS, SEQ
from tallylake.session import run_in_parallel
from tallylake.sources.lake import BRONZE, QUARANTINE, Lake
from tallylake.sources.uploads import (
    OTHER_FEED,
    get_columns_by_feed,
    get_latest_uploads,
    infer_feed,
    field_named,
    is_well_formed,
    parse_upload_records,
)

QUARANTINE_TABLE = "folder_uploads"

_COUNT_COLUMNS = ("records", "malformed", "kept")


def ingest_folder(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Write a bronze and a silver table for each feed and return an ingestion report.

    Each feed's latest uploads are unioned by header name and cleaned together. Malformed records
    and files missing required columns are quarantined. The report has one row per file, with row
    counts for bronze (`records`), quarantine (`malformed`) and silver (`kept`).
    """
    records = parse_upload_records(get_latest_uploads(uploads), feed=_table_name())
    records = stage(records.withColumn("accepted", has_required_columns()))
    accepted = records.filter("accepted")

    def ingest_feed(name: str, columns: Sequence[str]) -> DataFrame:
        columns = list(dict.fromkeys([*FEED_COLUMNS.get(name, ()), *columns]))
        values = map(
            Column.alias,
            map(field_named, columns),
            deduplicate_column_names(columns, [SEQ]),
        )
        feed_records = accepted.filter((F.col("feed") == name) & is_well_formed())
        raw = feed_records.select(*values, F.struct("file_id", "record_no").alias(SEQ))
        bronze = lake.table(BRONZE, _escape_folder_name(name)).replace(raw)
        silver = store_silver(_escape_folder_name(name), bronze, lake)
        file_id = F.col(SEQ)["file_id"]
        return bronze.select(file_id, F.lit("records")).union(
            silver.select(file_id, F.lit("kept"))
        )

    quarantined = lake.table(QUARANTINE, QUARANTINE_TABLE).replace(
        get_quarantine_records(records, rejected_file=~F.col("accepted"))
    )
    columns_by_feed = get_columns_by_feed(accepted)
    tasks = {
        name: partial(ingest_feed, name, columns)
        for name, columns in columns_by_feed.items()
    }
    malformed = quarantined.select("file_id", F.lit("malformed").alias("found_as"))
    counts = (
        reduce(DataFrame.union, run_in_parallel(lake.spark, tasks).values(), malformed)
        .groupBy("file_id")
        .agg(
            *[
                F.count_if(F.col("found_as") == name).alias(name)
                for name in _COUNT_COLUMNS
            ]
        )
    )
    files = records.select("file_id", "feed", "accepted").distinct()
    return files.join(counts, "file_id", "left").select(
        "file_id",
        F.col("feed").alias("table_name"),
        F.when(F.col("accepted"), "ok").otherwise("failed").alias("status"),
        *[
            F.when(F.col("accepted"), or_zero(name)).alias(name)
            for name in _COUNT_COLUMNS
        ],
    )


def _table_name() -> Column:
    """Return the feed name for the two known feeds, otherwise the lowercase file stem."""
    stem = F.regexp_replace(
        F.substring_index(F.lower("object_name"), "/", -1), r"\.csv\z", ""
    )
    return F.coalesce(F.nullif(infer_feed(), F.lit(OTHER_FEED)), stem)


def _escape_folder_name(table_name: str) -> str:
    """Escape characters that may be unsafe in a path, since table names come from input data."""
    return (
        re.sub(r"[^a-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", table_name) or "~"
    )

"""Bronze layer: ingest raw data, preserving its values and record order."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.staging import stage_scope
from tallylake.schemas import FEED_COLUMNS, SEQ
from tallylake.session import run_in_parallel
from tallylake.sources.csv_files import scan_records
from tallylake.sources.files import has_csv_files, list_names
from tallylake.sources.lake import (
    BRONZE,
    QUARANTINE,
    SOURCES,
    Lake,
    write_routed_tables,
)
from tallylake.sources.uploads import (
    get_latest_uploads,
    extract_extra_fields,
    infer_feed,
    field_named,
    has_columns,
    is_well_formed,
    parse_upload_records,
)

log = logging.getLogger(__name__)

OBJECTS = "objects"


def ingest_bronze(source: str, lake: Lake, table_name: str) -> DataFrame:
    """Overwrite a bronze table with the CSV records at `source`, a file or a folder.

    Fields remain strings. `seq` orders the records by file path, then by line within the file.
    Malformed records are written intact, with their `seq`, to the quarantine table of the same name.
    """
    accepted, malformed = scan_records(
        lake.spark, source, FEED_COLUMNS.get(table_name, ())
    )
    if (
        quarantined_count := lake.table(QUARANTINE, table_name)
        .replace(malformed)
        .count()
    ):
        log.warning(
            "%d malformed records of %s went to quarantine", quarantined_count, source
        )
    return lake.table(BRONZE, table_name).replace(accepted)


def run_bronze(source_dir: str, lake: Lake) -> list[str]:
    """Ingest each `<name>.csv` file and `<name>` folder of CSV files; return the table names."""
    sources = {}
    for entry in list_names(lake.spark, source_dir):
        table_name, source = re.sub(r"(?i)\.csv\Z", "", entry), f"{source_dir}/{entry}"
        if entry[0] in "._" or not (
            table_name in FEED_COLUMNS or has_csv_files(lake.spark, source)
        ):
            continue
        if sources.setdefault(table_name, source) != source:
            raise ValueError(
                f"Both {sources[table_name]} and {source} would be the table {table_name}"
            )
    if not sources:
        raise FileNotFoundError(f"There are no CSV files in {source_dir}")

    def ingest_table(table_name: str) -> None:
        if not lake.table(BRONZE, table_name).is_done():
            with stage_scope():
                ingest_bronze(sources[table_name], lake, table_name)

    return list(
        run_in_parallel(
            lake.spark, {name: partial(ingest_table, name) for name in sources}
        )
    )


def copy_sources(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Land each object's latest upload in the sources layer, and copy its bytes to bronze."""
    objects = get_latest_uploads(uploads).select(
        "object_name",
        "file_id",
        "uploaded_at",
        F.col("csv_text").cast("binary").alias("content"),
    )
    landed = lake.table(SOURCES, OBJECTS).replace(objects)
    return lake.table(BRONZE, OBJECTS).replace(landed)


def load_uploads(
    uploads: DataFrame,
    lake: Lake,
    feeds: Sequence[str] = tuple(FEED_COLUMNS),
    require_all_columns: bool = True,
) -> None:
    """Parse uploads into one bronze table per feed, matching columns by header name.

    Undeclared columns are kept in `extra`. Malformed records go to the feed's quarantine table.
    With `require_all_columns`, files missing a declared column are also quarantined.
    """
    routes = []
    for feed in feeds:
        declared_columns = FEED_COLUMNS[feed]
        matches_feed = F.col("feed") == feed
        is_rejected = (
            ~has_columns(declared_columns) if require_all_columns else F.lit(False)
        )
        should_quarantine = matches_feed & (is_rejected | F.col("malformed"))
        routes += [
            (
                lake.table(QUARANTINE, f"{feed}_uploads"),
                should_quarantine,
                _quarantine_columns(is_rejected),
            ),
            (
                lake.table(BRONZE, feed),
                matches_feed & is_well_formed(),
                _declared_columns(declared_columns),
            ),
        ]
    write_routed_tables(
        parse_upload_records(uploads.filter(infer_feed().isin(*feeds))), routes
    )


def select_declared_columns(
    records: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return well-formed upload records, with one string column per declared name."""
    return records.filter(is_well_formed()).select(*_declared_columns(column_names))


def get_quarantine_records(records: DataFrame, rejected_file: Column) -> DataFrame:
    """Return malformed records and all rows from rejected files, each with a `reason`."""
    quarantined = records.filter(rejected_file | F.col("malformed"))
    return quarantined.select(*_quarantine_columns(rejected_file))


def _declared_columns(column_names: Sequence[str]) -> list[Column]:
    position_columns = [F.col("file_id"), F.col("record_no")]
    extra = extract_extra_fields(column_names).alias("extra")
    return [
        *position_columns,
        *map(field_named, column_names),
        extra,
        F.struct(*position_columns).alias(SEQ),
    ]


def _quarantine_columns(rejected_file: Column) -> list[Column]:
    reason = (
        F.when(rejected_file, "rejected_file")
        .otherwise("malformed_record")
        .alias("reason")
    )
    return [
        F.col("file_id"),
        F.col("record_no"),
        reason,
        F.col("header"),
        F.col("fields"),
    ]

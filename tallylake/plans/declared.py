"""Publish uploaded tables with declared keys and column types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.columns import as_column, deduplicate_column_names
from tallylake.functions.parsing import to_id_or_null
from tallylake.functions.text import null_if_missing
from tallylake.functions.times import utc_now
from tallylake.operators.joins import lookup_join
from tallylake.operators.staging import stage
from tallylake.plans.publish import TableDeclaration, prepare_documents
from tallylake.schemas import KEY, WRITTEN_AT
from tallylake.session import run_in_parallel
from tallylake.sources.lake import QUARANTINE, SERVING, Lake
from tallylake.sources.uploads import (
    get_columns_by_feed,
    field_named,
    parse_upload_records,
)

# Field-level lineage: maps each document field to the upload and record that last wrote it.
LINEAGE_COLUMN = "_sources"

_LINEAGE_SCHEMA = (
    "struct<uploaded_at: timestamp_ntz, file_id: bigint, record_no: bigint>"
)
_VALUE_COLUMNS = {
    "string": "text_value",
    "double": "number_value",
    "timestamp_ntz": "time_value",
}
_METADATA_COLUMNS = (KEY, LINEAGE_COLUMN, WRITTEN_AT)


def publish_uploads(
    uploads: DataFrame,
    lake: Lake,
    declarations: Mapping[str, TableDeclaration],
    now: datetime | None = None,
) -> DataFrame:
    """Publish uploads whose names end in `<collection>.csv` and return one row per stored field.

    Keyed records are upserted in upload order, each overwriting only the columns in its header.
    Records for tables without a key are appended. Malformed records and records with an
    unparseable key are quarantined.
    """
    now, object_name = now or utc_now(), F.lower("object_name")
    collection = F.coalesce(
        *[F.when(object_name.endswith(f"{n}.csv"), n) for n in declarations]
    )
    records = parse_upload_records(
        uploads.filter(collection.isNotNull()), feed=collection
    )
    records = records.filter(F.col("record_no").isNotNull())
    records = stage(
        lookup_join(records, uploads.select("file_id", "uploaded_at"), ["file_id"])
    )
    headers = get_columns_by_feed(records)

    def publish_feed(name: str) -> DataFrame:
        feed_records = records.filter(F.col("feed") == name)
        return _publish_collection(
            feed_records, headers.get(name, []), declarations[name], lake, name, now
        )

    published = run_in_parallel(
        lake.spark, {n: partial(publish_feed, n) for n in declarations}
    )
    return reduce(DataFrame.union, published.values())


def _publish_collection(
    records: DataFrame,
    header: Sequence[str],
    declaration: TableDeclaration,
    lake: Lake,
    collection: str,
    now: datetime,
) -> DataFrame:
    reason = F.when(F.col("malformed"), "malformed_record")
    if declaration.key:
        reason = reason.when(
            to_id_or_null(field_named(declaration.key)).isNull(), "unreadable_key"
        )
    flagged = records.withColumn("reason", reason)
    quarantine_candidates = flagged.select(
        "file_id", "record_no", "reason", "header", "fields"
    )
    lake.table(QUARANTINE, f"{collection}_uploads").append(
        quarantine_candidates.dropna(subset=["reason"])
    )

    fields = [field for field in header if field != declaration.key]
    column_mapping = dict(
        zip(fields, deduplicate_column_names(fields, _METADATA_COLUMNS))
    )
    values = [
        null_if_missing(field_named(field)).alias(column)
        for field, column in column_mapping.items()
    ]
    keys = (
        [to_id_or_null(field_named(declaration.key)).alias(KEY)]
        if declaration.key
        else []
    )
    source = F.struct("uploaded_at", "file_id", "record_no")
    lineage = {
        column: F.when(F.array_contains("header", f), source)
        for f, column in column_mapping.items()
    }
    valid_rows = flagged.filter(F.col("reason").isNull()).select(
        *keys, *values, _build_lineage_map(lineage)
    )
    documents = prepare_documents(
        valid_rows, now, TableDeclaration(None, declaration.types)
    )

    table = lake.table(SERVING, collection)
    if not declaration.key:
        return _list_stored_fields(table.append(documents), collection, column_mapping)
    if table.exists():
        documents = table.read().unionByName(documents, allowMissingColumns=True)
    return _list_stored_fields(
        table.replace(_merge_latest_fields(documents)), collection, column_mapping
    )


def _merge_latest_fields(documents: DataFrame) -> DataFrame:
    """Merge documents by key, taking each field from the latest record that has that column."""
    lineage = {
        n: F.col(LINEAGE_COLUMN)[n]
        for n in documents.columns
        if n not in _METADATA_COLUMNS
    }
    return documents.groupBy(KEY).agg(
        *[
            F.max_by(as_column(name), source).alias(name)
            for name, source in lineage.items()
        ],
        _build_lineage_map({name: F.max(source) for name, source in lineage.items()}),
        F.max(WRITTEN_AT).alias(WRITTEN_AT),
    )


def _build_lineage_map(lineage: Mapping[str, Column]) -> Column:
    entries = [
        expr for name, source in lineage.items() for expr in (F.lit(name), source)
    ]
    return (
        F.create_map(*entries)
        .cast(f"map<string, {_LINEAGE_SCHEMA}>")
        .alias(LINEAGE_COLUMN)
    )


def _list_stored_fields(
    documents: DataFrame, collection: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    header_names = {column: field for field, column in column_mapping.items()}
    field_structs = [
        F.struct(
            F.col(LINEAGE_COLUMN)[name],
            F.lit(header_names.get(name, name)),
            *[
                as_column(name) if dtype == column_type else F.lit(None)
                for dtype in _VALUE_COLUMNS
            ],
        )
        for name, column_type in documents.dtypes
        if name not in _METADATA_COLUMNS
    ]
    value_schema = ", ".join(
        f"{name}: {dtype}" for dtype, name in _VALUE_COLUMNS.items()
    )
    field_schema = (
        f"struct<source: {_LINEAGE_SCHEMA}, column_name: string, {value_schema}>"
    )
    key = F.col(KEY) if KEY in documents.columns else F.lit(None).cast("bigint")
    field_array = F.array(*[field.cast(field_schema) for field in field_structs]).cast(
        f"array<{field_schema}>"
    )
    return (
        documents.select(
            F.lit(collection).alias("collection_name"),
            key.alias(KEY),
            F.inline(field_array),
        )
        .filter(F.col("source").isNotNull())
        .select(
            "collection_name",
            KEY,
            "source.file_id",
            "source.record_no",
            "column_name",
            *_VALUE_COLUMNS.values(),
        )
    )

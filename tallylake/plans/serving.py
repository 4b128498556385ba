"""Serving layer: read collections by endpoint, report their freshness and export them as JSON."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from tallylake.functions.amounts import finite_or_null, sum_or_zero
from tallylake.functions.documents import JSON_OPTIONS, parse_json_fields, to_document
from tallylake.functions.times import (
    display_timestamp,
    iso_timestamp,
    seconds_between,
    time_literal,
    utc_now,
)
from tallylake.operators.rows import FLOAT_TYPES, map_columns, project, trim_strings
from tallylake.operators.staging import collect_as_literals
from tallylake.schemas import KEY, WRITTEN_AT
from tallylake.session import run_in_parallel
from tallylake.sources.exports import write_export
from tallylake.sources.formats import LINES
from tallylake.sources.lake import EXPORTS, SERVING, Lake, Table, read_tables

# Maps each endpoint to its backing collection.
ENDPOINTS = {
    "agg_daily": "agg_daily",
    "agg_monthly": "agg_monthly",
    "dim_client": "dim_client",
    "dim_date": "dim_date",
    "fact_purchase": "fact_purchases",
    "kpis": "kpis",
    "revenue_by_country": "revenue_by_country",
    "stats_by_product": "stats_by_product",
}

# Endpoints shown on the freshness dashboard: all except the dimensions.
MONITORED_ENDPOINTS = tuple(name for name in ENDPOINTS if not name.startswith("dim_"))

# Approximate number of documents per page in a paginated export.
ENVELOPE_DOCUMENTS = 5_000

_METADATA_COLUMNS = (KEY, "doc_id", WRITTEN_AT)


def get_collection(lake: Lake, endpoint: str) -> Table:
    """Return the collection backing an endpoint."""
    if endpoint not in ENDPOINTS:
        raise ValueError(
            f"Unknown endpoint {endpoint!r}; choose from {', '.join(ENDPOINTS)}"
        )
    return lake.table(SERVING, ENDPOINTS[endpoint])


def sanitize(collection: DataFrame, key_name: str = "id_client") -> DataFrame:
    """Rename the key, format dates and timestamps as ISO strings and drop metadata columns."""
    formatted_df = _format_timestamps(collection.withColumnRenamed(KEY, key_name))
    return project(formatted_df, _visible_columns(formatted_df))


def scan_serving(lake: Lake, endpoint: str) -> DataFrame:
    """Read and sanitize all documents for an endpoint."""
    return sanitize(get_collection(lake, endpoint).read())


def register_endpoints(lake: Lake) -> list[str]:
    """Register each published endpoint as a temporary SQL view and return the view names."""
    published_dfs = read_tables(lake, SERVING, ENDPOINTS.values())
    names = [
        endpoint
        for endpoint, collection in ENDPOINTS.items()
        if collection in published_dfs
    ]
    for endpoint in names:
        sanitize(published_dfs[ENDPOINTS[endpoint]]).createOrReplaceTempView(endpoint)
    return names


def latest_written_at(collection: DataFrame) -> DataFrame:
    """Return one row with the collection's latest write timestamp (null if it has none)."""
    return collection.agg(F.max(WRITTEN_AT).alias("latest_written_at"))


def serve_rows(collection: DataFrame) -> DataFrame:
    """Return sanitized documents with the collection's latest write timestamp as an ISO string."""
    freshness_columns = collect_as_literals(
        _format_timestamps(latest_written_at(collection))
    )
    return sanitize(collection).withColumns(freshness_columns)


def union_write_timestamps(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the write timestamps of several collections as input for `freshness_report`."""
    timestamp_dfs = [
        df.select(F.lit(name).alias("collection_name"), WRITTEN_AT)
        for name, df in collections.items()
    ]
    return reduce(DataFrame.union, timestamp_dfs)


def freshness_report(
    timestamps_df: DataFrame, api_time: datetime, now: datetime
) -> DataFrame:
    """Report each monitored endpoint's latest write and its lag at read time and display time."""
    latest_write = F.col("latest_written_at")
    endpoint_aggs = [
        F.struct(
            F.lit(endpoint).alias("endpoint"),
            F.max(
                F.when(
                    F.col("collection_name") == ENDPOINTS[endpoint], F.col(WRITTEN_AT)
                )
            ).alias("latest_written_at"),
        )
        for endpoint in MONITORED_ENDPOINTS
    ]
    return (
        timestamps_df.agg(F.array(*endpoint_aggs).alias("endpoints"))
        .select(F.inline("endpoints"))
        .withColumns(
            {
                "server_lag_s": seconds_between(latest_write, time_literal(api_time)),
                "client_lag_s": seconds_between(latest_write, time_literal(now)),
                "shown": display_timestamp(latest_write),
            }
        )
    )


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `document` column, with ISO timestamps and explicit nulls.

    Imported documents keep their original fields, including those outside the known schema.
    """
    formatted_df = _format_timestamps(map_columns(df, FLOAT_TYPES, finite_or_null))
    document = to_document(_visible_columns(formatted_df))
    if "doc_json" in df.columns:
        temporal_columns = [
            name for name, dtype in df.dtypes if dtype in ("date", "timestamp_ntz")
        ]
        document = F.coalesce(_sanitize_imported_document(temporal_columns), document)
    return formatted_df.select(document.alias("document"))


def export_documents(df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Export a table as JSON Lines with trimmed strings, and return the lines as `document`."""
    location = f"{lake.root}/{EXPORTS}/{name}_documents"
    return write_export(to_json_documents(trim_strings(df)), location, LINES)


def serve_envelope(
    lake: Lake,
    endpoint: str,
    now: datetime | None = None,
    envelope_documents: int = ENVELOPE_DOCUMENTS,
) -> DataFrame:
    """Export all pages of an endpoint, one envelope per line, and return the lines as `payload`.

    Each envelope contains `data`, `page` (1-based), `pages` (page count), `total` (document
    count), `latest_written_at` and `api_time`. An empty collection still produces one page.
    """
    collection = get_collection(lake, endpoint).read()
    row_count, latest_write = collection.agg(
        F.count("*"), iso_timestamp(F.max(WRITTEN_AT))
    ).first()
    page_count = max(1, math.ceil(row_count / envelope_documents))
    metadata = {
        "page": F.col("page") + 1,
        "pages": F.lit(page_count),
        "total": F.lit(row_count),
        "latest_written_at": F.lit(latest_write).cast("string"),
        "api_time": iso_timestamp(time_literal(now or utc_now())),
    }
    metadata_json = to_document(value.alias(name) for name, value in metadata.items())
    data = F.array_join(F.collect_list("document"), ",")
    envelope = F.concat(
        F.lit('{"data":['), data, F.lit("],"), F.substr(metadata_json, F.lit(2))
    )
    # Hash each row's position in storage: it distinguishes duplicates and is stable across retries.
    page = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(page_count))
    envelopes = (
        to_json_documents(collection.withColumnRenamed(KEY, "id_client"))
        .withColumn("page", page)
        .unionByName(
            lake.spark.range(0, page_count, 1, 1).toDF("page"), allowMissingColumns=True
        )
        .groupBy("page")
        .agg(envelope.alias("payload"))
    )
    return write_export(
        envelopes.select("payload"), f"{lake.root}/{EXPORTS}/{endpoint}", LINES
    )


def serve_envelopes(
    lake: Lake, endpoints: Iterable[str] = tuple(ENDPOINTS), now: datetime | None = None
) -> DataFrame:
    """Export endpoints with a shared `api_time`, then read back and summarize each export."""
    now = now or utc_now()
    exports = run_in_parallel(
        lake.spark,
        {name: partial(serve_envelope, lake, name, now) for name in endpoints},
    )
    payload_dfs = [
        df.withColumn("endpoint", F.lit(name)) for name, df in exports.items()
    ]
    schema = (
        f"data array<struct<{KEY}: string>>, latest_written_at string, api_time string"
    )
    return (
        reduce(DataFrame.union, payload_dfs)
        .select("endpoint", F.inline(F.array(F.from_json("payload", schema))))
        .groupBy("endpoint")
        .agg(
            sum_or_zero(F.size("data")).alias("documents"),
            F.max("latest_written_at").alias("latest_written_at"),
            F.max("api_time").alias("api_time"),
        )
    )


def _sanitize_imported_document(temporal_columns: Iterable[str]) -> Column:
    """Return `doc_json` with formatted timestamps and no metadata, or null if not a JSON object."""

    def replace_timestamp(name: Column, value: Column) -> Column:
        for column in temporal_columns:
            value = F.when(name == column, F.col(column).cast("variant")).otherwise(
                value
            )
        return value

    fields = F.from_json("doc_json", "map<string, variant>", JSON_OPTIONS)
    visible_fields = F.map_filter(
        fields, lambda name, _: ~name.isin(*_METADATA_COLUMNS)
    )
    is_object = parse_json_fields("doc_json", [KEY]).isNotNull()
    return F.when(
        is_object, F.to_json(F.transform_values(visible_fields, replace_timestamp))
    )


def _format_timestamps(df: DataFrame) -> DataFrame:
    return map_columns(df, (DateType, TimestampNTZType), iso_timestamp)


def _visible_columns(df: DataFrame) -> list[str]:
    return [
        c
        for c in df.columns
        if not c.startswith("_") and c not in ("doc_id", "doc_json")
    ]

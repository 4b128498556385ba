"""Parsing of responses captured from the serving endpoints.

A payload is an envelope `{"data": [...], "latest_written_at": ..., "api_time": ...}` or a bare
array of documents. Anything else is marked as failed, even if it starts with valid JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import or_zero
from tallylake.functions.columns import ColumnOrName, as_column
from tallylake.functions.documents import (
    JSON_OPTIONS,
    parse_json_array,
    parse_json_fields,
    quote_numbers,
)
from tallylake.functions.parsing import parse_as_type, to_timestamp_or_null
from tallylake.functions.text import strip
from tallylake.functions.times import seconds_between
from tallylake.operators.rows import drop_missing, with_columns_evaluated_once
from tallylake.operators.skew import repartition_by_hash

ENVELOPE = "envelope"
ARRAY = "array"
FAILED = "failed"
ENVELOPE_TIMES = ("latest_written_at", "api_time")


def is_successful() -> Column:
    """Check whether the HTTP status is 200. The status is null for timeouts."""
    return F.col("http_status") == 200


def parse_payloads(df: DataFrame, payload: ColumnOrName) -> DataFrame:
    """Add each payload's `outcome`, `data` (an array of JSON strings) and envelope timestamps."""
    text = F.col("_payload")
    # Route each payload to the matching parser based on its first non-whitespace character.
    object_json = F.when(text.rlike(r"\A\s*+\{"), text)
    array_json = F.when(text.rlike(r"\A\s*+\["), text)
    # Reparse an object only if the first parse fails, in case its `data` is just not an array.
    null_data = F.lit(None).cast("array<string>")
    parsed_envelope = F.coalesce(
        parse_json_fields(object_json, ENVELOPE_TIMES, arrays=["data"]),
        parse_json_fields(object_json, [*ENVELOPE_TIMES, "data"]).withField(
            "data", null_data
        ),
    )
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, {"_payload": as_column(payload)}),
        {"_envelope": parsed_envelope, "_array": parse_json_array(array_json)},
    )
    envelope = F.col("_envelope")
    array = F.col("_array")
    outcome = F.when(envelope.isNotNull(), ENVELOPE).when(array.isNotNull(), ARRAY)
    return parsed_df.select(
        *df.columns,
        outcome.otherwise(FAILED).alias("outcome"),
        F.coalesce(envelope["data"], array).alias("data"),
        *[to_timestamp_or_null(envelope[name]).alias(name) for name in ENVELOPE_TIMES],
    )


def parse_envelope(df: DataFrame, payload: str, fields: Mapping[str, str]) -> DataFrame:
    """Explode `payload` into one row per document, with `element_no`, typed fields and timestamps.

    Payloads are only split in their input partition. The documents are then repartitioned so that
    parsing and casting are distributed across the cluster.
    """
    raw_payload = as_column(payload)
    text = strip(payload)
    # Elements are extracted as text, so prefix strings starting with `{` to tell them from objects.
    prefixed_text = F.regexp_replace(text, r'([\[,]\s*+")(?=\{|\\u007[bB])', "$1_")
    text = F.when(
        raw_payload.contains('"{') | raw_payload.contains('"\\u007'), prefixed_text
    ).otherwise(text)
    passthrough_columns = df.drop(payload).columns
    # `posexplode_outer` keeps Spark from evaluating `data` again to check whether it is empty.
    elements = parse_payloads(df, quote_numbers(text, fields)).select(
        *passthrough_columns,
        *ENVELOPE_TIMES,
        F.posexplode_outer("data").alias("_offset", "_element"),
    )
    elements = repartition_by_hash(
        drop_missing(elements, ["_offset"]), *passthrough_columns, "_offset"
    )
    object_json = F.when(F.col("_element").startswith("{"), F.col("_element"))
    raw_fields = F.from_json(
        object_json, ", ".join(f"`{name}` string" for name in fields), JSON_OPTIONS
    )
    return with_columns_evaluated_once(elements, {"_fields": raw_fields}).select(
        *passthrough_columns,
        (F.col("_offset") + 1).alias("element_no"),
        *[
            parse_as_type(F.col("_fields")[name], type_name).alias(name)
            for name, type_name in fields.items()
        ],
        *ENVELOPE_TIMES,
    )


def response_lags(responses: DataFrame) -> DataFrame:
    """Add each response's outcome, document count, and server-side and client-side data lag."""
    return parse_payloads(
        responses, F.when(is_successful(), F.col("payload"))
    ).withColumns(
        {
            "documents": or_zero(F.array_size("data")).cast("bigint"),
            "server_lag_s": seconds_between("latest_written_at", "api_time"),
            "client_lag_s": seconds_between("latest_written_at", "received_at"),
        }
    )

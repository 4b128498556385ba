"""Publish gold tables as collections in the serving layer.

A collection is a typed table with a write timestamp on each row. Keyed collections have an `_id`
column. Documents imported from a legacy store also keep their `doc_id` and original `doc_json`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import nan_to_null
from tallylake.functions.times import time_literal, utc_now
from tallylake.operators.column_types import cast_columns, coerce_by_name, promote_key
from tallylake.operators.keyed import (
    get_tie_break_columns,
    latest_per_key,
    upsert_by_key,
)
from tallylake.operators.rows import (
    FLOAT_TYPES,
    map_columns,
    trim_strings,
    with_json_fields,
)
from tallylake.operators.staging import stage_unless_small
from tallylake.operators.star import as_facts
from tallylake.schemas import (
    CLIENT_ATTRIBUTES,
    GOLD_TABLES,
    KEY,
    SERVED_FIELDS,
    WRITTEN_AT,
)
from tallylake.session import run_in_parallel
from tallylake.sources.lake import GOLD, SERVING, Lake, read_tables, write_tables
from tallylake.sources.literal import create_literal_df

UPSERT = "upsert"
APPEND = "append"
REPLACE = "replace"
SKIPPED = "skipped"

KEYLESS_COLLECTIONS = tuple(name for name in GOLD_TABLES if name != "dim_client")


@dataclass(frozen=True)
class TableDeclaration:
    """A table's key column (`None` if keyless) and overrides for name-based type inference."""

    key: str | None
    types: Mapping[str, str] = field(default_factory=dict)


def stamp_written_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the same write timestamp to every row, defaulting to the current UTC time."""
    return df.withColumn(WRITTEN_AT, time_literal(now or utc_now()))


def prepare_documents(
    df: DataFrame,
    now: datetime | None = None,
    declaration: TableDeclaration | None = None,
) -> DataFrame:
    """Trim strings, cast columns, promote the key, convert NaN to null and add a write timestamp.

    Anything not specified in `declaration` is inferred from column names.
    """
    overrides = declaration.types if declaration else {}
    types = {name: dtype for name, dtype in overrides.items() if name in df.columns}
    typed_df = cast_columns(coerce_by_name(trim_strings(df), leave=types), types)
    if declaration is None or declaration.key:
        typed_df = promote_key(typed_df, declaration and declaration.key)
    return stamp_written_at(map_columns(typed_df, FLOAT_TYPES, nan_to_null), now)


def publish_table(
    df: DataFrame,
    lake: Lake,
    name: str,
    now: datetime | None = None,
    keyless: str = REPLACE,
    declaration: TableDeclaration | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Publish one table to the collection `name` and return the write mode used.

    Keyed tables are upserted. Keyless tables overwrite the collection unless `keyless="append"`,
    in which case every publish appends another copy of the rows.
    """
    if keyless not in (REPLACE, APPEND):
        raise ValueError(f"keyless must be {REPLACE!r} or {APPEND!r}, not {keyless!r}")
    documents = prepare_documents(df, now, declaration)
    collection = lake.table(SERVING, name)
    if KEY not in documents.columns:
        (collection.append if keyless == APPEND else collection.replace)(
            documents, partition_by
        )
        return keyless
    if collection.exists():
        collection.replace(upsert_by_key(collection.read(), documents, KEY))
    else:
        collection.replace(
            latest_per_key(documents, [KEY], get_tie_break_columns(documents))
        )
    return UPSERT


def publish(
    lake: Lake,
    tables: Sequence[str] = GOLD_TABLES,
    now: datetime | None = None,
    keyless: str = REPLACE,
    declarations: Mapping[str, TableDeclaration] | None = None,
) -> DataFrame:
    """Publish gold tables with a shared write timestamp and return a per-collection report.

    Tables missing from gold are reported as skipped. Any other failure is raised.
    """
    now = now or utc_now()
    gold_dfs = read_tables(lake, GOLD, tables)
    before_dfs = _read_collections(lake, tables)

    def publish_gold_table(name: str) -> str:
        declaration = (declarations or {}).get(name)
        partition_by = lake.table(GOLD, name).partition_columns()
        return publish_table(
            gold_dfs[name], lake, name, now, keyless, declaration, partition_by
        )

    tasks = {name: partial(publish_gold_table, name) for name in gold_dfs}
    modes = dict.fromkeys(tables, SKIPPED) | run_in_parallel(lake.spark, tasks)
    return _build_publish_report(
        lake, modes, before_dfs, gold_dfs, _read_collections(lake, tables)
    )


def typed_documents(docs: DataFrame, name: str) -> DataFrame:
    """Parse one collection's JSON documents from a store dump into typed columns."""
    collection_df = docs.filter(F.col("collection_name") == name).drop(
        "collection_name"
    )
    fields = SERVED_FIELDS[name]
    # Unlike IDs, counts may have a fractional part: parse them as doubles, then truncate.
    count_fields = [
        f
        for f, dtype in fields.items()
        if dtype == "bigint" and not f.startswith("id_")
    ]
    typed_df = with_json_fields(
        collection_df, "doc_json", fields | dict.fromkeys(count_fields, "double")
    )
    return typed_df.withColumns({f: F.col(f).try_cast("bigint") for f in count_fields})


def import_store(
    lake: Lake,
    clients: DataFrame | None = None,
    docs: DataFrame | None = None,
    collections: Iterable[str] = KEYLESS_COLLECTIONS,
) -> None:
    """Bootstrap the serving layer from a legacy store dump.

    `clients` populates the customer collection and `docs` populates the keyless `collections`.
    Existing collections are left unchanged.
    """
    to_import = {}
    if clients is not None and not lake.table(SERVING, "dim_client").exists():
        to_import["dim_client"] = clients
    if docs is not None:
        missing_names = [
            name for name in collections if not lake.table(SERVING, name).exists()
        ]
        to_import |= _split_dump(docs, missing_names)
    write_tables(to_import, lake, SERVING)


def get_write_order_columns(documents: DataFrame) -> list[str]:
    """Return the available columns, if any, that sort documents from oldest to newest."""
    return [name for name in (WRITTEN_AT, "doc_id") if name in documents.columns]


def deduplicate_served_facts(lake: Lake) -> DataFrame:
    """Deduplicate served purchases after repeated appends, keeping the latest document per ID.

    Documents with a null purchase ID are all retained. Returns the retained documents with
    `_copies`, the number of copies of each before deduplication.
    """
    collection = lake.table(SERVING, "fact_purchases")
    return collection.replace(_latest_per_purchase(collection.read()))


def get_current_facts(documents: DataFrame) -> DataFrame:
    """Return served purchases for reporting, deduplicated by ID and dated by `date_achat`."""
    return as_facts(_latest_per_purchase(documents.drop("doc_json")))


def _latest_per_purchase(documents: DataFrame) -> DataFrame:
    stored_df = documents.drop("_copies")
    sort_key = F.struct(
        *get_write_order_columns(stored_df),
        F.xxhash64(*SERVED_FIELDS["fact_purchases"]),
    )
    latest_df = (
        stored_df.filter(F.col("id_achat").isNotNull())
        .groupBy("id_achat")
        .agg(
            F.max_by(F.struct("*"), sort_key).alias("document"),
            F.count("*").alias("_copies"),
        )
        .select("document.*", "_copies")
    )
    null_key_df = stored_df.filter(F.col("id_achat").isNull()).withColumn(
        "_copies", F.lit(1)
    )
    return latest_df.unionByName(null_key_df)


def get_pending_client_changes(customers: DataFrame, served_df: DataFrame) -> DataFrame:
    """Return customers that are new, changed or absent relative to the served collection."""
    new_df = trim_strings(customers).select(
        "id_client", F.struct(*CLIENT_ATTRIBUTES).alias("new")
    )
    old_df = served_df.select(
        F.col(KEY).alias("id_client"), F.struct(*CLIENT_ATTRIBUTES).alias("old")
    )
    new_row, old_row = F.col("new"), F.col("old")
    is_matched = new_row.isNotNull() & old_row.isNotNull()
    changed_columns = [
        F.when(is_matched & ~new_row[name].eqNullSafe(old_row[name]), name)
        for name in CLIENT_ATTRIBUTES
    ]
    change_type = (
        F.when(is_matched, "changed").when(old_row.isNull(), "new").otherwise("absent")
    )
    return (
        new_df.join(old_df, "id_client", "full_outer")
        .filter(~new_row.eqNullSafe(old_row))
        .select(
            "id_client",
            change_type.alias("change_type"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        )
    )


def _split_dump(
    docs: DataFrame, names: Sequence[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a loader per collection. Dumps are mostly purchases, so summaries share one scan."""
    summary_names = [name for name in names if name != "fact_purchases"]
    source_dfs = dict.fromkeys(names, docs)
    if len(summary_names) > 1:
        summaries_df = stage_unless_small(
            docs.filter(F.col("collection_name").isin(summary_names))
        )
        source_dfs |= dict.fromkeys(summary_names, summaries_df)
    return {name: partial(typed_documents, df, name) for name, df in source_dfs.items()}


def _read_collections(lake: Lake, names: Iterable[str]) -> dict[str, DataFrame]:
    tables = {name: lake.table(SERVING, name) for name in names}
    return {name: table.read() for name, table in tables.items() if table.exists()}


def _build_publish_report(
    lake: Lake,
    modes: Mapping[str, str],
    before_dfs: Mapping[str, DataFrame],
    published_dfs: Mapping[str, DataFrame],
    after_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute the before, published and after row counts per collection in one aggregation."""
    states = {
        "docs_before": before_dfs,
        "docs_published": published_dfs,
        "docs_after": after_dfs,
    }
    modes_df = create_literal_df(
        lake.spark, modes.items(), "collection_name string, publish_mode string"
    )
    null_ts = F.lit(None).cast("timestamp_ntz")
    tagged_dfs = [
        df.select(
            *map(F.lit, (name, None, state)),
            WRITTEN_AT if dfs is after_dfs else null_ts,
        )
        for state, dfs in states.items()
        for name, df in dfs.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs, modes_df.select("*", F.lit(""), null_ts))
        .toDF(*modes_df.columns, "state", WRITTEN_AT)
        .groupBy("collection_name")
        .agg(
            F.max("publish_mode").alias("publish_mode"),
            *[F.count_if(F.col("state") == state).alias(state) for state in states],
            F.max(WRITTEN_AT).alias("latest_written_at"),
        )
    )

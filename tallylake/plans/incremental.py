"""Incremental table updates: merges, incremental aggregates, backfills and version history."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.amounts import sum_revenue, sum_or_zero, count_transactions
from tallylake.functions.times import year_month
from tallylake.operators.joins import lookup_join
from tallylake.operators.keyed import latest_per_key
from tallylake.operators.ordered import lead, with_window_columns, row_number, lag
from tallylake.operators.rows import drop_missing
from tallylake.operators.staging import (
    checkpoint,
    collect_as_literals,
    stage,
    stage_unless_small,
)
from tallylake.operators.star import as_facts
from tallylake.schemas import ACHAT_COLUMNS, CLIENT_ATTRIBUTES, SEQ
from tallylake.sources.lake import Table

# Partition value for purchases with a null timestamp.
NULL_MONTH_PARTITION = "none"

_READ_THROUGH = "read_through"
_INCREMENT = "increment"
_DAILY_SUM_COLUMNS = ("transactions", "revenue", "amounts")


def merge_into(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch into a table, rewriting only the files that contain a batch key.

    `combine` takes the rows of those files and the batch, and returns the replacement rows. These
    are sorted by key, so old keys are clustered in files that later batches do not rewrite.
    """
    if not table.exists():
        return table.replace(combine(batch.limit(0), batch).orderBy(*key))
    batch = stage_unless_small(batch)
    return table.rewrite(
        affected=lambda stored: filter_by_batch_keys(stored, batch, key),
        change=lambda stored: combine(stored, batch).orderBy(*key),
    )


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch."""
    candidates = filter_by_batch_range(stored, batch, key[0])
    return lookup_join(candidates, batch.select(*key).distinct(), key, "left_semi")


def filter_by_batch_range(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to the batch's range of `column`, enabling Parquet data skipping."""
    bounds = collect_as_literals(
        batch.agg(F.min(column).alias("low"), F.max(column).alias("high"))
    )
    return stored.filter(F.col(column).between(bounds["low"], bounds["high"]))


def initialize_history(table: Table, achats: DataFrame) -> None:
    """Write the initial purchase history for `merge_purchases`, sorted by purchase id."""
    purchases = as_facts(achats).select(*ACHAT_COLUMNS).orderBy("id_achat")
    table.replace(
        purchases.withColumns({"merge_action": F.lit("kept"), "batch": F.lit("")})
    )


def merge_purchases(table: Table, batch: DataFrame) -> DataFrame:
    """Upsert a batch, replacing all stored rows with a matching purchase id; return the history.

    Only files containing a matching id are rewritten. `merge_action` records this batch's effect on
    each row: `inserted`, `updated` or `kept`. A replay of the last batch is detected by its content
    hash.
    """
    key, batch = ["id_achat"], stage(batch.select(*ACHAT_COLUMNS))
    batch_hash = str(batch.agg(F.bit_xor(F.xxhash64(*ACHAT_COLUMNS))).first()[0])

    def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
        matched_keys = stage(
            lookup_join(stored.select(*key), batch, key, "left_semi").distinct()
        )
        incoming = lookup_join(
            batch, matched_keys.withColumn("merge_action", F.lit("updated")), key
        )
        incoming = incoming.fillna({"merge_action": "inserted"}).withColumn(
            "batch", F.lit(batch_hash)
        )
        return incoming.unionByName(lookup_join(stored, matched_keys, key, "left_anti"))

    merged = merge_into(table.once("merge", batch_hash), batch, key, upsert)
    action = F.when(F.col("batch") == batch_hash, F.col("merge_action")).otherwise(
        "kept"
    )
    return merged.select(*ACHAT_COLUMNS, action.alias("merge_action"))


def update_daily(table: Table, achats: DataFrame) -> DataFrame:
    """Add the purchases loaded since the last call to a stored daily aggregate.

    The `loaded_at` watermark and the rows at that exact timestamp are committed with the sums, so
    late-arriving rows with the same timestamp are counted exactly once. Stored sums are
    incremented, never recomputed. `change_type` records the last increment's effect on each day
    (`new`, `revised` or `kept`), and `revenue_before` holds the day's revenue before that
    increment. The initial load does not count as an increment.
    """
    commit_markers = table.stored_marks()
    loaded_at = F.col("loaded_at")
    new_rows = as_facts(achats).select(*ACHAT_COLUMNS, "date", "loaded_at")
    increment_id = commit_markers.get(_INCREMENT)
    watermark_rows = new_rows.limit(0)
    if increment_id:
        watermark_rows = _watermark_rows_table(table, increment_id).read()
    if commit_markers.get(_READ_THROUGH):
        watermark = F.lit(commit_markers[_READ_THROUGH]).cast("timestamp_ntz")
        late_rows = new_rows.filter(loaded_at == watermark).exceptAll(watermark_rows)
        new_rows = late_rows.union(new_rows.filter(loaded_at > watermark))

    new_watermark = new_rows.agg(F.max(loaded_at).cast("string")).first()[0]
    if new_watermark or not increment_id:
        increment_id = uuid.uuid4().hex
        label = increment_id if table.exists() else "first load"
        is_at_watermark = loaded_at == F.lit(new_watermark).cast("timestamp_ntz")
        _watermark_rows_table(table, increment_id).replace(
            watermark_rows.union(new_rows).filter(is_at_watermark)
        )
        increment = (
            drop_missing(new_rows, ["date"])
            .groupBy("date")
            .agg(
                count_transactions(), sum_revenue(), F.count("montant").alias("amounts")
            )
            .withColumns(
                {
                    "revenue_before": F.lit(None).cast("double"),
                    "increment": F.lit(label),
                }
            )
        )
        idempotent_table = table.once(_READ_THROUGH, new_watermark or "").once(
            _INCREMENT, increment_id
        )
        merge_into(idempotent_table, increment, ["date"], _add_increment)

    is_unchanged = F.col("increment") != increment_id
    change_type = F.when(is_unchanged, "kept").when(
        F.col("revenue_before").isNull(), "new"
    )
    revenue_before = F.when(is_unchanged, F.col("revenue")).otherwise(
        F.col("revenue_before")
    )
    return table.read().select(
        "date",
        "transactions",
        "revenue",
        F.try_divide("revenue", "amounts").alias("avg_ticket"),
        change_type.otherwise("revised").alias("change_type"),
        revenue_before.alias("revenue_before"),
    )


def store_by_month(table: Table, achats: DataFrame) -> DataFrame:
    """Overwrite the table with purchases partitioned by `year_month`."""
    return table.replace(
        _with_month(as_facts(achats).select(*ACHAT_COLUMNS)), ["year_month"]
    )


def append_by_month(table: Table, achats: DataFrame) -> DataFrame:
    """Append purchases as is to a table partitioned by `year_month`."""
    return table.append(_with_month(achats), ["year_month"])


def backfill_months(table: Table, months: Sequence[str]) -> DataFrame:
    """Deduplicate and rewrite the given month partitions without reading the others."""
    return table.rewrite(
        affected=lambda stored: stored.filter(F.col("year_month").isin(*months)),
        change=lambda stored: stored.distinct(),
    )


def build_version_history(clients: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer history, with each version valid until the next is loaded.

    A load with unchanged attributes does not create a version. If a customer has several rows with
    the same `loaded_at`, the last one is kept.
    """
    partition_by = ["id_client"]
    order_by = ["loaded_at"]
    attributes = F.struct(*CLIENT_ATTRIBUTES)
    snapshots = checkpoint(
        latest_per_key(
            drop_missing(clients, partition_by), [*partition_by, *order_by], [SEQ]
        )
    )
    changes = checkpoint(
        with_window_columns(snapshots, partition_by, order_by, before=lag(attributes))
        .filter(~attributes.eqNullSafe(F.col("before")))
        .select(*partition_by, *CLIENT_ATTRIBUTES, *order_by)
    )
    versions = with_window_columns(
        changes,
        partition_by,
        order_by,
        version_no=row_number(),
        valid_to=lead("loaded_at"),
    )
    return versions.select(
        "id_client",
        F.col("version_no").cast("int"),
        *CLIENT_ATTRIBUTES,
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _with_month(achats: DataFrame) -> DataFrame:
    return achats.withColumn(
        "year_month", F.coalesce(year_month("date_achat"), F.lit(NULL_MONTH_PARTITION))
    )


def _watermark_rows_table(table: Table, increment: str) -> Table:
    return Table(table.spark, f"{table.location}/rows_at_mark/{increment}")


def _add_increment(stored: DataFrame, increment: DataFrame) -> DataFrame:
    combined = stored.withColumn("_is_new", F.lit(False)).unionByName(
        increment.withColumn("_is_new", F.lit(True))
    )
    stored_revenue = F.max(F.when(~F.col("_is_new"), F.col("revenue")))
    revenue_before = F.when(F.max("_is_new"), stored_revenue).otherwise(
        F.max("revenue_before")
    )
    return combined.groupBy("date").agg(
        *[sum_or_zero(name).alias(name) for name in _DAILY_SUM_COLUMNS],
        revenue_before.alias("revenue_before"),
        F.max_by("increment", "_is_new").alias("increment"),
    )

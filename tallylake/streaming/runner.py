"""Run streaming queries that write to lake tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.keyed import latest_per_key
from tallylake.operators.staging import stage_scope
from tallylake.session import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from tallylake.sources.lake import GOLD, Lake

# Spark commits one state store per shuffle partition in every batch. For a few rows per day, a
# large cluster's partition count would produce thousands of nearly empty files.
SMALL_STATE_PARTITIONS = 4


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for small-state streams, copying the config but capping shuffle partitions.

    Spark has no per-query partition setting, so a separate session avoids affecting other queries.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(
        SHUFFLE_PARTITIONS_SETTING,
        min(get_shuffle_partitions(spark), SMALL_STATE_PARTITIONS),
    )
    return session


def start_foreach_batch_query(
    stream: DataFrame,
    lake: Lake,
    name: str,
    apply_batch: Callable[[DataFrame, Lake], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` on each micro-batch and checkpoints to the lake.

    By default it processes all available data and stops. If `every` is set (e.g. `1 minute`), it
    keeps running at that trigger interval. On restart, Spark may replay the last batch. The lake
    passed to `apply_batch` skips writes to tables that the batch has already written, so
    `apply_batch` must write each table at most once.
    """

    def apply_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        with stage_scope():
            apply_batch(batch, lake.once(name, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", f"{lake.root}/_streams/{name}")
        .outputMode("update")
        .foreachBatch(apply_batch_idempotently)
        .trigger(**trigger)
        .start()
    )


def start_gold_table_query(
    aggregate: DataFrame,
    lake: Lake,
    name: str,
    key: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a small gold table by `key`."""

    def apply_batch(updates: DataFrame, lake: Lake) -> None:
        table = lake.table(GOLD, name)
        if table.is_done():
            # Force evaluation on replay: Spark commits state only if the batch is computed.
            updates.count()
        elif table.exists():
            existing = table.read().withColumn("_is_new", F.lit(False))
            combined = existing.unionByName(updates.withColumn("_is_new", F.lit(True)))
            table.replace(latest_per_key(combined, key, ["_is_new"]).drop("_is_new"))
        else:
            table.replace(updates)

    return start_foreach_batch_query(aggregate, lake, name, apply_batch, every)

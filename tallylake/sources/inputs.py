"""Batch and streaming readers for the input tables at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.schemas import INPUT_SCHEMAS

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_input(
    spark: SparkSession, data_dir: str, name: str, layout: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, or that of the table named by `layout`."""
    return spark.read.schema(INPUT_SCHEMAS[layout or name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    # Spark treats a plain path as a directory. A glob pattern can also match a single file.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )

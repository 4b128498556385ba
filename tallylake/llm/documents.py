"""Shared Spark helpers for document operators: document keys, result columns and staged steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.columns import as_column
from tallylake.operators.joins import lookup_join
from tallylake.operators.staging import stage_result

# These columns identify a document and define the document sort order.
KEY_COLUMNS = ["doc", "tag"]

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_document_key(docs: DataFrame) -> DataFrame:
    """Return `KEY_COLUMNS` and `text`, nesting other columns in `rest` to avoid name collisions."""
    text = F.col("text").cast("string")
    other_columns = [as_column(name) for name in docs.columns if name.lower() != "text"]
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64(text).alias("tag"),
        text.alias("text"),
        F.struct(*other_columns).alias("rest"),
    )


def restore_columns(
    rows: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Reverse `add_document_key(original_df)`, restoring the original columns.

    Each column in `results` replaces the column of the same name, or is appended if there is none.
    """
    results = {"text": F.col("text"), **results}
    restored = [
        results.pop(name.lower(), F.col("rest")[name]).alias(name)
        for name in original_df.columns
    ]
    return rows.select(
        *restored, *[value.alias(name) for name, value in results.items()]
    )


def rewrite_texts(
    docs: DataFrame, clean_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `clean_fn` to the texts in `docs`, dropping documents that it reduces to whitespace.

    `clean_fn` returns `text` and `n_removed`. All other input columns are preserved, regardless of
    their names.
    """
    cleaned = clean_fn(
        add_document_key(docs).select(F.col("doc").alias("doc_id"), "text", "rest")
    )
    return restore_columns(
        cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")), docs
    )


def restore_doc_id(doc: Column) -> Column:
    """Convert the key column `doc` back to `doc_id`, mapping the sentinel value to null."""
    return F.when(doc != _NULL_ID_SENTINEL, doc)


def filter_repeated_values(
    rows: DataFrame, column: str, weight: Column | None = None
) -> DataFrame:
    """Return rows whose `column` value occurs more than once, adding the count as `frequency`.

    Each row is counted `weight` times. `rows` is read more than once, so it should be staged.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts = (
        rows.groupBy(column)
        .agg(frequency.alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    return lookup_join(rows, counts, [column], "inner")


def run_staged_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Run a pipeline of staged steps, keeping only the final result in the shared directory.

    Staged steps are never recomputed, so immediate shuffle file cleanup is enabled. Peak disk usage
    then depends on the largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage_result(steps)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)

"""Cleaning rules that transform raw customer and purchase records into silver rows.

All cleaning functions pass unknown columns through. With `per`, rows are grouped by those columns
(for example, by uploaded file) and each group is cleaned independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parsing import (
    to_id_or_null,
    to_number_or_null,
    to_timestamp_or_null,
)
from tallylake.functions.text import (
    normalize_country,
    normalize_email,
    null_if_missing,
    strip,
)
from tallylake.operators.joins import lookup_join
from tallylake.operators.keyed import (
    get_tie_break_columns,
    deduplicate_rows,
    latest_per_key,
)
from tallylake.operators.quantiles import (
    FENCE_FACTOR,
    attach_fences,
    filter_iqr,
    iqr_bounds,
    is_outlier,
)
from tallylake.operators.rows import (
    drop_empty_rows,
    drop_missing,
    filter_non_negative,
    null_na_tokens,
    with_columns_evaluated_once,
)
from tallylake.operators.staging import stage
from tallylake.schemas import REQUIRED_ACHAT_COLUMNS, SEQ

NEGATIVE = "negative"
OUTLIER = "outlier"
SUPERSEDED = "superseded"


def clean_clients(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Normalize and cast customer records, keeping the latest record for each customer.

    Records are ordered by sign-up date, and a missing or unparseable date counts as the latest.
    Ties go to the record that arrived last.
    """
    typed_df = with_columns_evaluated_once(
        raw,
        {
            "id_client": to_id_or_null("id_client"),
            "date_inscription": to_timestamp_or_null("date_inscription"),
        },
    )
    order_by = [
        F.col("date_inscription").isNull(),
        "date_inscription",
        *get_tie_break_columns(raw),
    ]
    latest_df = latest_per_key(
        drop_missing(typed_df, ["id_client"]), [*per, "id_client"], order_by
    )
    return latest_df.withColumns(
        {
            "nom": null_if_missing(strip("nom")),
            "email": null_if_missing(normalize_email(null_if_missing("email"))),
            "pays": null_if_missing(normalize_country("pays")),
        }
    )


def cast_achats(raw: DataFrame) -> DataFrame:
    """Cast purchase fields to their types. Missing or unparseable values become null."""
    typed_df = with_columns_evaluated_once(
        raw,
        {
            "id_achat": to_id_or_null("id_achat"),
            "id_client": to_id_or_null("id_client"),
            "date_achat": to_timestamp_or_null("date_achat"),
            "montant": to_number_or_null("montant"),
        },
    )
    if "produit" not in raw.columns:
        return typed_df
    return typed_df.withColumn("produit", null_if_missing("produit"))


def usable_achats(raw: DataFrame) -> DataFrame:
    """Return the typed, complete, non-negative purchases used to compute the outlier fences."""
    return filter_non_negative(
        drop_missing(cast_achats(raw), REQUIRED_ACHAT_COLUMNS), "montant"
    )


def clean_achats(
    raw: DataFrame, k: float = FENCE_FACTOR, per: Sequence[str] = ()
) -> DataFrame:
    """Drop incomplete, negative and outlier purchases, then keep the latest version of each.

    The order matters: duplicates count towards the outlier fences, and an older version of a
    purchase is kept when the latest is an outlier.
    """
    inliers_df = filter_iqr(usable_achats(raw), "montant", k, per)
    return latest_per_key(
        inliers_df, [*per, "id_achat"], ["date_achat", *get_tie_break_columns(raw)]
    )


def clean_generic(raw: DataFrame) -> DataFrame:
    """Clean any other table: drop empty rows and deduplicate, keeping the first occurrence."""
    value_columns = [name for name in raw.columns if name != SEQ]
    return deduplicate_rows(drop_empty_rows(null_na_tokens(raw), value_columns))


def clean_table(table_name: str, raw: DataFrame) -> DataFrame:
    """Dispatch to a cleaning function by table name. `achats_clients` is treated as customers."""
    if "client" in table_name.lower():
        return clean_clients(raw)
    if "achat" in table_name.lower():
        return clean_achats(raw)
    return clean_generic(raw)


def validation_failure_reason() -> Column:
    """Return a typed purchase's first missing required field, else `negative`, or null if valid."""
    null_checks = [
        F.when(F.col(name).isNull(), name) for name in REQUIRED_ACHAT_COLUMNS
    ]
    return F.coalesce(*null_checks, F.when(F.col("montant") < 0, NEGATIVE))


def flag_rejected_achats(
    raw: DataFrame, k: float = FENCE_FACTOR, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each raw purchase record's `seq` and the `reason` that `clean_achats` rejects it.

    The reason is the name of a missing field, `negative`, `outlier` or `superseded`, or null for
    an accepted record. `seq` must be unique. The columns in `keep` are passed through.
    """
    with_fences_df = attach_fences(
        cast_achats(raw), iqr_bounds(usable_achats(raw), "montant", k)
    )
    row_reason = F.coalesce(
        validation_failure_reason(), F.when(is_outlier("montant"), OUTLIER)
    )
    flagged_df = stage(
        with_fences_df.select(
            SEQ, *keep, "id_achat", "date_achat", row_reason.alias("reason")
        )
    )
    version = F.struct("date_achat", SEQ)
    duplicate_keys_df = (
        flagged_df.filter(F.col("reason").isNull())
        .groupBy("id_achat")
        .agg(F.max(version).alias("_winner"), F.count("*").alias("_versions"))
        .filter(F.col("_versions") > 1)
    )
    reason = F.coalesce("reason", F.when(version != F.col("_winner"), SUPERSEDED))
    return lookup_join(flagged_df, duplicate_keys_df, ["id_achat"]).select(
        SEQ, *keep, reason.alias("reason")
    )


def get_rejected_achats(raw: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Return the unmodified purchase records that `clean_achats` rejects, with their `reason`."""
    return lookup_join(
        raw, drop_missing(flag_rejected_achats(raw, k), ["reason"]), [SEQ], "inner"
    )

"""Numeric helpers for amounts, and aggregates shared by all sales tables."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(as_column(number)) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(is_finite(number), as_column(number))


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    number = as_column(number)
    return F.when(~F.isnan(number), number)


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(as_column(number), F.lit(0))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents so that floating-point summation order does not affect rankings."""
    return F.round(as_column(amount), 2)


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return growth as a fraction of `previous`, or null if `previous` is null or zero."""
    current = as_column(current)
    previous = as_column(previous)
    return finite_or_null(F.try_divide(current - previous, previous))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum a column, returning zero when it has no non-null values."""
    return or_zero(F.sum(as_column(amount)))


def sum_revenue(amount: ColumnOrName = "montant") -> Column:
    """Sum the amounts, aliased as `revenue`."""
    return sum_or_zero(amount).alias("revenue")


def count_transactions() -> Column:
    """Count purchases with a non-null ID, aliased as `transactions`."""
    return F.count("id_achat").alias("transactions")

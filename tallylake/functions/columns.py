"""Helpers for columns of any type."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return `value` as a Column. Names are quoted because CSV headers may contain dots."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def deduplicate_column_names(
    header: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Append `_` to empty, reserved or duplicate names until they are unique, ignoring case."""
    seen, names = {"", *reserved}, []
    for name in header:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        names.append(name)
    return names


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression by column name, since building each node requires a JVM call."""

    @lru_cache(maxsize=256)
    def build_cached(sc: SparkContext, name: str) -> Column:
        return build(name)

    @wraps(build)
    def wrapper(column: ColumnOrName, *args: object, **kwargs: object) -> Column:
        if isinstance(column, str) and not args and not kwargs:
            return build_cached(SparkContext.getOrCreate(), column)
        return build(column, *args, **kwargs)

    return wrapper


def explode_with_subtotal(dimension: ColumnOrName) -> Column:
    """Explode a dimension into a detail row with its value and a subtotal row marked by null.

    Unlike in `cube`, a row with a null dimension contributes only to the subtotal.
    """
    value = as_column(dimension)
    subtotal_marker = F.lit(None)
    return F.explode(
        F.when(value.isNull(), F.array(subtotal_marker)).otherwise(
            F.array(value, subtotal_marker)
        )
    )

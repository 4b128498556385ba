"""Date arithmetic and formatting for `timestamp_ntz` columns.

`date_format`, `date_trunc` and `timestamp_diff` convert these values through the session time zone,
which shifts timestamps that fall in a DST gap. The functions here avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal, converting timezone-aware datetimes to UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def day_literal(day: date) -> Column:
    """Create a date literal."""
    return F.lit(day.isoformat()).cast("date")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to `timestamp_ntz` in UTC."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(as_column(timestamp))
    return time_literal(EPOCH) + since_epoch


def truncate_to_day(time: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(time).cast("date")


def hour_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(as_column(time))
    )


def truncate_to_week(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(truncate_to_day(time), "week")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month. Cheaper to group by than `year_month`."""
    return F.trunc(truncate_to_day(time), "month")


def month_number(time: ColumnOrName) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return F.year(truncate_to_day(time)) * 12 + F.month(truncate_to_day(time))


def year_month(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return F.substring_index(truncate_to_day(time).cast("string"), "-", 2)


def month_start(label: ColumnOrName) -> Column:
    """Parse a strict `yyyy-MM` label to the first day of that month, or null if invalid."""
    label = as_column(label)
    return F.when(
        label.rlike(r"\A(?!0000)\d{4}-(?:0[1-9]|1[0-2])\z"), label.try_cast("date")
    )


def iso_week(time: ColumnOrName) -> Column:
    """Return the ISO-8601 week number."""
    return F.weekofyear(truncate_to_day(time))


def iso_year(time: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, which is the year of that week's Thursday."""
    return F.year(F.date_add(truncate_to_week(time), 3))


def date_parts(time: ColumnOrName) -> list[Column]:
    """Return the `day`, ISO `week`, `month` and calendar (not ISO) `year` columns."""
    day = truncate_to_day(time)
    return [
        F.dayofmonth(day).alias("day"),
        iso_week(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
    ]


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in signed, fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def iso_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss`, with six-digit microseconds if nonzero."""
    text = F.replace(_to_timestamp_string(time), F.lit(" "), F.lit("T"))
    # Reference `text` only once, since it may come from an expensive expression.
    with_decimal_point = F.substring_index(F.concat(text, F.lit(".")), ".", 2)
    return F.replace(F.rpad(with_decimal_point, 26, "0"), F.lit(".000000"))


def display_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncated to seconds, or `N/A` if null."""
    return F.coalesce(
        F.substring_index(_to_timestamp_string(time), ".", 1), F.lit("N/A")
    )


def _to_timestamp_string(time: ColumnOrName) -> Column:
    return as_column(time).cast("timestamp_ntz").cast("string")

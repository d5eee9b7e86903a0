"""Date and timestamp column expressions, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_format,
    date_from_unix_date,
    datediff,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    year,
)

from tillwise.functions.columns import ColumnOrName

# The shop's peak season: November and December.
HOLIDAY_MONTHS = (11, 12)

_MICROSECOND = timedelta(microseconds=1)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the start of its month. Cheaper to group by than ``year_month``."""
    return trunc(date_col, "month")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_offset(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months between two dates, ignoring days: 31 January to 1 February is 1."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")


def days_since(date_col: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of days from a date to ``as_of``, negative if the date is later."""
    return datediff(lit(as_of), date_col).cast("long")


def shift_date(date_col: ColumnOrName, days: Column, max_date: date) -> Column:
    """Add ``days`` to a date, capping the result at ``max_date``."""
    shifted = date_add(date_col, days.cast("int"))
    return when(shifted > max_date, max_date).otherwise(shifted)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    days = _floor_to_units(unix_micros(timestamp), timedelta(days=1))
    return date_from_unix_date(days.cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return _floor_to_units(unix_micros(end) - unix_micros(start), timedelta(seconds=1))


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + duration // _MICROSECOND)


def _floor_to_units(microseconds: Column, unit: timedelta) -> Column:
    unit_micros = lit(unit // _MICROSECOND)
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )

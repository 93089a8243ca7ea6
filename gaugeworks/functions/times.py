"""Date and time parsing for the feeds, and calendar arithmetic on ``TIMESTAMP_NTZ`` values.

Unlike ``date_trunc`` and ``timestampdiff``, these functions never cast to a timezone-aware
timestamp, so results do not depend on the session time zone or daylight saving time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    substr,
    substring,
    timestamp_add,
    translate,
    trunc,
    when,
)

from gaugeworks.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "Asia/Seoul"

_YEAR_PATTERN = r"\A(?!0000)\d{4}"
# Use year 1 as the epoch so that hour indexes are never negative.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def parse_ymd(col: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` string as a date, returning null for any other input."""
    col = as_column(col)
    return when(col.rlike(_YEAR_PATTERN + r"\d{4}\z"), _parse_date_prefix(col))


def parse_clock24(col: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm``, treating exactly ``24:00`` as midnight of the next day."""
    col = as_column(col)
    midnight = substring(col, 1, 10).try_cast("timestamp_ntz")
    minutes = _parse_two_digits(col, 12) * 60 + _parse_two_digits(col, 15)
    return when(
        col.rlike(_YEAR_PATTERN + r"-\d\d-\d\d (?:(?:[01]\d|2[0-3]):[0-5]\d|24:00)\z"),
        timestamp_add("MINUTE", minutes, midnight),
    )


def parse_hour24(col: ColumnOrName) -> Column:
    """Parse a ten-digit ``yyyyMMddHH`` string, treating hour 24 as midnight of the next day."""
    col = as_column(col)
    return when(
        col.rlike(_YEAR_PATTERN + r"\d{4}(?:[01]\d|2[0-4])\z"),
        timestamp_add(
            "HOUR", _parse_two_digits(col, 9), start_of_day(_parse_date_prefix(col))
        ),
    )


def parse_year_month(col: ColumnOrName) -> Column:
    """Parse ``2023-01`` or ``2023-1`` as the first day of the month; other formats return null."""
    col = as_column(col)
    return when(col.rlike(_YEAR_PATTERN + r"-\d\d?\z"), col.try_cast("date"))


def format_trading_hour(hour: ColumnOrName) -> Column:
    """Format a trading hour (1-24) as ``HH:00:00``. Hour 24 is ``00:00:00`` on the same date."""
    return concat(lpad(pmod(hour, 24).cast("string"), 2, "0"), lit(":00:00"))


def join_year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Concatenate as ``year-month`` without padding. Return null if either part is null."""
    return concat(year, lit("-"), month)


def hyphenate_year_month(col: ColumnOrName) -> Column:
    """Convert a string such as ``202301`` to ``2023-01``."""
    return join_year_month(substring(col, 1, 4), substr(col, lit(5)))


def date_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight at the start of a date."""
    return as_column(day).cast("timestamp_ntz")


def truncate_to_period(time: ColumnOrName, grain: str) -> Column:
    """Return the start date of the enclosing ``day``, ``week`` (from Monday) or ``month``."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"unknown grain {grain!r}")
    return date_of(time) if grain == "day" else trunc(date_of(time), grain)


def to_hour_index(time: ColumnOrName) -> Column:
    """Return whole hours since the year 1 epoch, for grouping, differences and window frames."""
    return floor((as_column(time) - expr(_EPOCH_SQL)).cast("bigint") / 3600)


def hour_start(hour_index: ColumnOrName) -> Column:
    """Convert an index from :func:`to_hour_index` to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", hour_index, expr(_EPOCH_SQL))


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return hour_start(to_hour_index(time))


def to_month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index, for differences and window frames."""
    return F.year(day) * 12 + F.month(day) - 1


def utc_to_local(utc_time: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in Korea."""
    return convert_timezone(lit("UTC"), lit(LOCAL_ZONE), utc_time)


def batch_hour(run_utc: ColumnOrName = "run_utc") -> Column:
    """Return a run's batch hour: its local time truncated to the hour."""
    return truncate_to_hour(utc_to_local(run_utc))


def format_hour(time: ColumnOrName) -> Column:
    """Format the hour of day as two digits."""
    return lpad(F.hour(time).cast("string"), 2, "0")


def format_hour_stamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH``, used to name hourly archives."""
    return concat(date_of(time).cast("string"), lit("_"), format_hour(time))


def format_run_stamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH-mm-ss``, used to name a run's export."""
    return translate(as_column(time).cast("string"), " :", "_-")


def _parse_two_digits(col: Column, position: int) -> Column:
    return substring(col, position, 2).try_cast("int")


def _parse_date_prefix(digits: Column) -> Column:
    parts = substring(digits, 1, 4), substring(digits, 5, 2), substring(digits, 7, 2)
    return concat_ws("-", *parts).try_cast("date")

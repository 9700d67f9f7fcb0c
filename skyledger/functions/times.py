"""Arithmetic on ``timestamp_ntz`` that does not depend on the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` all convert through the session time zone,
which shifts times near daylight saving transitions, so the library uses these functions instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

_LOGGER_TIME_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d++)?\z"


def seconds_interval(num_seconds: Column | int) -> Column:
    """Return an interval of ``num_seconds`` seconds."""
    if isinstance(num_seconds, Column):
        return F.lit(timedelta(seconds=1)) * num_seconds
    return F.lit(timedelta(seconds=num_seconds))


def period_start(time: Column | str, duration_s: int) -> Column:
    """Return the start of the tumbling window of ``duration_s`` seconds that contains ``time``.

    Spark allows only one window duration per projection and drops rows with a null timestamp.
    """
    return F.window(time, f"{duration_s} seconds")["start"]


def hour_start(time: Column | str = "timestamp_utc") -> Column:
    """Truncate a timestamp to the hour, aliased as ``hour_start``."""
    return period_start(time, HOUR_S).alias("hour_start")


def utc_date(time: Column | str = "timestamp_utc") -> Column:
    """Return the date of a UTC timestamp, aliased as ``utc_date``."""
    return F.to_date(time).alias("utc_date")


def dated(rows: DataFrame, time: Column | str = "timestamp_utc") -> DataFrame:
    """Add the :func:`utc_date` column, overwriting any existing partition value."""
    return rows.withColumn("utc_date", F.to_date(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_hour(time: Column) -> Column:
    """Return the whole hours since the Unix epoch."""
    return F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)


def second_of_day(time: Column) -> Column:
    """Return the whole seconds since midnight."""
    return seconds_between(F.to_date(time).cast("timestamp_ntz"), time)


def clock_offset(offset_min: Column) -> Column:
    """Return a station's UTC offset as an interval, defaulting to zero if it is null."""
    return seconds_interval(F.coalesce(offset_min, F.lit(0)).cast("long") * MINUTE_S)


def parse_logger_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp, dropping fractional seconds; null if invalid."""
    return F.regexp_extract(text, _LOGGER_TIME_PATTERN, 1).try_cast("timestamp_ntz")

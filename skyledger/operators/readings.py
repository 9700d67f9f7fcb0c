"""Reshaping transformations shared by the observation reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import is_usable
from skyledger.functions.times import hour_start
from skyledger.sensors import READING_COLUMNS


def to_long(
    observations: DataFrame,
    ids: Sequence[Column | str],
    columns: Sequence[str] = READING_COLUMNS,
) -> DataFrame:
    """Unpivot to one row of ``ids``, ``column_name`` and ``reading`` per non-null value."""
    unpivoted = observations.unpivot(list(ids), list(columns), "column_name", "reading")
    return unpivoted.filter(F.col("reading").isNotNull())


def usable_readings(
    observations: DataFrame,
    ids: Sequence[Column | str],
    columns: Sequence[str] = READING_COLUMNS,
) -> DataFrame:
    """Unpivot like :func:`to_long`, dropping NaN, infinities and the logger's error sentinel."""
    return to_long(observations, ids, columns).filter(is_usable("reading"))


def time_series(observations: DataFrame, column: str) -> DataFrame:
    """Deduplicate ``column`` by station and timestamp, keeping the highest ``payload_id``."""
    return observations.groupBy("station_id", "timestamp_utc").agg(
        F.max("payload_id").alias("payload_id"),
        F.max_by(column, "payload_id").alias(column),
    )


def hourly_temperature(observations: DataFrame) -> DataFrame:
    """Average the usable ``temperature`` readings per station and ``hour_start``."""
    return (
        observations.filter(is_usable("temperature"))
        .groupBy("station_id", hour_start())
        .agg(F.avg("temperature").alias("temperature"))
    )

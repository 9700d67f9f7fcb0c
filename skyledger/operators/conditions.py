"""Incremental weather aggregates that do not depend on message order or batching."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import is_usable, usable_reading
from skyledger.functions.times import hour_start, utc_date
from skyledger.sensors import READING_COLUMNS

SUMMARIZED_READINGS = ("temperature", "precipitation", "windspdmax")

_SENSOR_KEYS = ["station_id", "column_name"]
_HOURLY_SUM_COLUMNS = [
    "messages",
    "accepted",
    "temperature_sum",
    "temperature_count",
    "rain_mm",
]


def hourly_summaries(validated_messages: DataFrame) -> DataFrame:
    """Count all messages and aggregate their usable readings per station and hour."""
    return validated_messages.groupBy(
        "station_id", hour_start("received_at"), utc_date("received_at")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("reason")).alias("accepted"),
        F.sum(usable_reading("temperature")).alias("temperature_sum"),
        F.count(usable_reading("temperature")).alias("temperature_count"),
        F.sum(usable_reading("precipitation")).alias("rain_mm"),
        F.max(usable_reading("windspdmax")).alias("gust_max"),
        F.avg(usable_reading("temperature")).alias("temperature_mean"),
    )


def add_hourly_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two :func:`hourly_summaries` results into one covering both sets of messages."""
    sums = (F.sum(name).alias(name) for name in _HOURLY_SUM_COLUMNS)
    return (
        stored.unionByName(new)
        .groupBy("station_id", "hour_start", "utc_date")
        .agg(*sums, F.max("gust_max").alias("gust_max"))
        .withColumn(
            "temperature_mean", F.try_divide("temperature_sum", "temperature_count")
        )
    )


@cache
def _latest_reading_agg(column: str) -> Column:
    """Build the latest-usable-reading aggregate, cached to avoid rebuilding it per micro-batch."""
    value = F.struct("timestamp_utc", "payload_id", F.col(column).alias("reading"))
    return F.max(F.when(is_usable(column), value)).alias(column)


def latest_readings(observations: DataFrame, *, is_live: bool) -> DataFrame:
    """Return the latest usable reading per station and sensor, aggregating before the unpivot."""
    return (
        observations.groupBy("station_id")
        .agg(*map(_latest_reading_agg, READING_COLUMNS))
        .unpivot("station_id", list(READING_COLUMNS), "column_name", "latest")
        .filter(F.col("latest").isNotNull())
        .select(*_SENSOR_KEYS, "latest.*", F.lit(is_live).alias("is_live"))
    )


def keep_latest_readings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two :func:`latest_readings` results by latest time, then ID, then live over archived."""
    latest = F.max(F.struct("timestamp_utc", "payload_id", "is_live", "reading")).alias(
        "winner"
    )
    return (
        stored.unionByName(new)
        .groupBy(*_SENSOR_KEYS)
        .agg(latest)
        .select(*_SENSOR_KEYS, "winner.*")
    )

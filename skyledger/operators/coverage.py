"""Station reporting gaps, completeness metrics and time series resampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import is_usable
from skyledger.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    micros_between,
    period_start,
    second_of_day,
    seconds_interval,
    seconds_between,
    utc_date,
)
from skyledger.operators.joins import with_station_columns
from skyledger.operators.readings import time_series
from skyledger.operators.sequences import Ordering, with_adjacent_rows

# Logger reporting interval, unless overridden in the station registry.
DEFAULT_INTERVAL_S = 10


def _interval_s() -> Column:
    configured = F.col("interval_s")
    return F.when(configured >= 1, configured).otherwise(DEFAULT_INTERVAL_S)


def find_reporting_gaps(
    archive: DataFrame, stations: DataFrame, max_intervals: int = 3
) -> DataFrame:
    """Find consecutive report times more than ``max_intervals`` reporting intervals apart."""
    report_times = archive.select("station_id", "timestamp_utc").distinct()
    ordering = Ordering.by_time(["station_id"], "timestamp_utc")
    start = F.col("timestamp_utc")
    end = F.col("next.timestamp_utc")
    return (
        with_station_columns(
            with_adjacent_rows(report_times, ordering, "timestamp_utc"),
            stations,
            "interval_s",
        )
        .filter(end - start > seconds_interval(_interval_s()) * max_intervals)
        .select(
            "station_id",
            start.alias("gap_start"),
            end.alias("gap_end"),
            seconds_between(start, end).alias("gap_s"),
            _interval_s().alias("interval_s"),
        )
    )


def find_delayed_bursts(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Find seconds in which a station delivered several distinct messages after missed intervals.

    Messages have no event time, so an entire burst is stored under its arrival time.
    ``held_back`` counts the delayed messages, and ``first_due_at`` is when the first was due.
    """
    arrivals = messages.groupBy(
        "station_id", period_start("received_at", 1).alias("timestamp_utc")
    ).agg(F.count_distinct(F.unhex(F.sha2("body", 256))).alias("bodies"))
    ordering = Ordering.by_time(["station_id"], "timestamp_utc")
    time = F.col("timestamp_utc")
    previous_time = F.col("previous.timestamp_utc")
    missed_intervals = F.floor(
        seconds_between(previous_time, time) / _interval_s() - 0.5
    )
    return (
        with_station_columns(
            with_adjacent_rows(arrivals, ordering, "timestamp_utc"),
            stations,
            "interval_s",
        )
        .filter((F.col("bodies") > 1) & (missed_intervals > 0))
        .withColumn("held_back", F.least(F.col("bodies") - 1, missed_intervals))
        .select(
            "station_id",
            "timestamp_utc",
            previous_time.alias("previous_arrival"),
            "held_back",
            (time - seconds_interval(F.col("held_back") * _interval_s())).alias(
                "first_due_at"
            ),
        )
    )


def daily_completeness(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the fraction of reporting slots filled per registered station and archive date."""
    slot = F.floor(second_of_day(F.col("timestamp_utc")) / _interval_s())
    actual = (
        with_station_columns(archive, stations, "interval_s", how="inner")
        .groupBy("station_id", utc_date())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(slot).alias("filled_slots"),
        )
    )
    calendar = (
        archive.select(utc_date()).distinct().agg(F.collect_list("utc_date")).scalar()
    )
    expected = stations.withColumn("calendar", calendar).select(
        "station_id",
        F.explode("calendar").alias("utc_date"),
        F.ceil(DAY_S / _interval_s()).alias("expected_slots"),
    )
    return (
        expected.join(actual, ["station_id", "utc_date"], "left")
        .fillna(0, ["row_count", "filled_slots"])
        .select("station_id", "utc_date", "row_count", "expected_slots", "filled_slots")
        .withColumn("completeness", F.col("filled_slots") / F.col("expected_slots"))
    )


def resample(
    archive: DataFrame,
    column: str,
    step_s: int = 10 * MINUTE_S,
    max_gap_s: int = HOUR_S,
) -> DataFrame:
    """Resample ``column`` to a regular grid, linearly interpolating gaps of up to ``max_gap_s``."""
    series = time_series(archive.filter(is_usable(column)), column).drop("payload_id")
    ordering = Ordering.by_time(["station_id"], "timestamp_utc")
    time = F.col("timestamp_utc")
    next_time = F.col("next.timestamp_utc")
    grid_time = F.col("grid_time")

    # Each point generates the grid times in the half-open interval [time, next_time).
    fill_end = F.when(
        next_time - time <= seconds_interval(max_gap_s), next_time
    ).otherwise(time)
    steps = F.sequence(
        F.lit(0), F.floor(seconds_between(F.col("origin"), fill_end) / step_s)
    )
    weight = micros_between(time, grid_time) / micros_between(time, next_time)
    interpolated_value = (
        F.col(column) + (F.col(f"next.{column}") - F.col(column)) * weight
    )
    return (
        with_adjacent_rows(series, ordering, "timestamp_utc", column)
        .withColumn("origin", period_start(time, step_s))
        .withColumn("step", F.explode(steps))
        .withColumn(
            "grid_time", F.col("origin") + seconds_interval(F.col("step") * step_s)
        )
        .filter((grid_time == time) | ((grid_time > time) & (grid_time < next_time)))
        .select(
            "station_id",
            "grid_time",
            F.when(grid_time == time, F.col(column))
            .otherwise(interpolated_value)
            .alias(column),
            (grid_time != time).alias("interpolated"),
        )
    )

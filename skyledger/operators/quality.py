"""Data quality checks on stored readings, whose values are not range-checked at ingestion."""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import (
    exceeds,
    is_usable,
    saturation_pressure_mbar,
    usable_reading,
)
from skyledger.functions.times import HOUR_S, dated, seconds_interval
from skyledger.operators.medians import order_statistics
from skyledger.operators.readings import time_series, usable_readings
from skyledger.operators.sequences import (
    BLOCK_S,
    Ordering,
    collapse_runs,
    with_adjacent_rows,
)
from skyledger.sensors import ERROR_SENTINEL, READING_COLUMNS

ValidRanges = Mapping[str, tuple[float | None, float | None]]

_TILT_COLUMNS = ["tiltns", "tiltwe"]


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Keep the row with the highest ``payload_id`` per station and timestamp, flagging conflicts.

    Duplicates are compared by a 64-bit fingerprint, so each task shuffles one row per key
    regardless of how many it read.
    """
    # Hashing skips nulls, so include a null flag for each column in the fingerprint.
    fingerprint = F.xxhash64(*READING_COLUMNS, *map(F.isnull, READING_COLUMNS))
    return (
        archive.withColumn("fingerprint", fingerprint)
        .groupBy("station_id", "timestamp_utc")
        .agg(
            F.max("payload_id").alias("payload_id"),
            F.count("*").alias("copies"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflicting"),
            F.max_by(F.struct(*READING_COLUMNS), "payload_id").alias("survivor"),
        )
        .select("*", "survivor.*")
        .drop("survivor")
    )


def _finite_limits(ranges: ValidRanges) -> list[tuple[float, float]]:
    """Return each reading column's limits, clamped so that NaN and infinities are out of range."""
    max_float = sys.float_info.max
    limits = []
    for column in READING_COLUMNS:
        low, high = ranges.get(column, (None, None))
        low = -max_float if low is None else max(low, -max_float)
        high = max_float if high is None else min(high, max_float)
        limits.append((float(low), float(high)))
    return limits


def nullify_implausible_readings(archive: DataFrame, ranges: ValidRanges) -> DataFrame:
    """Set exactly the values flagged by :func:`find_implausible_readings` to null."""
    cleaned_columns = {}
    for column, (low, high) in zip(READING_COLUMNS, _finite_limits(ranges)):
        reading = F.col(column)
        is_plausible = reading.between(low, high)
        if low <= ERROR_SENTINEL <= high:
            is_plausible &= reading != ERROR_SENTINEL
        cleaned_columns[column] = F.when(is_plausible, reading)
    return archive.withColumns(cleaned_columns)


def find_implausible_readings(archive: DataFrame, ranges: ValidRanges) -> DataFrame:
    """Return one row per value flagged as 'nan', 'infinite', 'sentinel', 'low' or 'high'."""
    position = F.col("position")
    reading = F.col("reading")
    low, high = (
        F.lit(list(bounds))[position] for bounds in zip(*_finite_limits(ranges))
    )
    flag = (
        F.when(F.isnan(reading), "nan")
        .when(F.abs(reading) == math.inf, "infinite")
        .when(reading == ERROR_SENTINEL, "sentinel")
        .when(reading < low, "low")
        .when(reading > high, "high")
    )
    return (
        archive.select(
            "*", F.posexplode(F.array(*READING_COLUMNS)).alias("position", "reading")
        )
        .withColumns(
            {"column_name": F.lit(list(READING_COLUMNS))[position], "flag": flag}
        )
        .filter(F.col("flag").isNotNull())
        .select(
            "payload_id",
            "column_name",
            "station_id",
            "timestamp_utc",
            "reading",
            "flag",
        )
    )


def find_temperature_spikes(
    archive: DataFrame, threshold: float = 5.0, within_s: int = 2 * HOUR_S
) -> DataFrame:
    """Find readings more than ``threshold`` degrees above, or below, both adjacent readings."""
    series = time_series(archive.filter(is_usable("temperature")), "temperature")
    ordering = Ordering.by_time(["station_id"], "timestamp_utc")
    timestamp = F.col("timestamp_utc")
    current_temp = F.col("temperature")
    previous_temp = F.col("previous.temperature")
    next_temp = F.col("next.temperature")
    deviation = F.greatest(
        current_temp - F.greatest(previous_temp, next_temp),
        F.least(previous_temp, next_temp) - current_temp,
    )
    return (
        with_adjacent_rows(series, ordering, "timestamp_utc", "temperature")
        .filter((deviation > threshold) & exceeds(deviation, threshold))
        .filter(
            timestamp - F.col("previous.timestamp_utc") <= seconds_interval(within_s)
        )
        .filter(F.col("next.timestamp_utc") - timestamp <= seconds_interval(within_s))
        .select(
            "payload_id",
            "station_id",
            "timestamp_utc",
            "temperature",
            previous_temp.alias("previous_temperature"),
            next_temp.alias("next_temperature"),
        )
    )


def stuck_sensors(
    archive: DataFrame,
    columns: Sequence[str] = ("temperature", "humidity", "atmospheric_pressure"),
    min_readings: int = 4,
    min_duration_s: int = 3 * HOUR_S,
) -> DataFrame:
    """Find long runs of identical usable values. Gaps and unusable values do not break a run."""
    readings = usable_readings(
        archive, ["station_id", "timestamp_utc", "payload_id"], columns
    )
    ordering = Ordering.by_arrival(
        archive, "timestamp_utc", "payload_id", within=["column_name"]
    )
    return (
        collapse_runs(
            readings, ordering, "reading", inner_runs=min_duration_s < BLOCK_S
        )
        .select(
            "column_name",
            F.col("first.payload_id").alias("first_payload_id"),
            "station_id",
            F.col("first.timestamp_utc").alias("start_time"),
            F.col("last.timestamp_utc").alias("end_time"),
            F.col("length").alias("readings"),
            F.col("reading").alias("stuck_value"),
        )
        .filter(F.col("readings") >= min_readings)
        .filter(
            F.col("end_time") - F.col("start_time") >= seconds_interval(min_duration_s)
        )
    )


def find_humidity_mismatches(
    archive: DataFrame, max_difference: float = 5.0
) -> DataFrame:
    """Find rows whose humidity differs from the value implied by vapour pressure and temperature.

    The dew point is derived from vapour pressure alone, so this is its only row-level consistency
    check. ``max_difference`` is in percentage points.
    """
    sensor_columns = ["temperature", "vp", "humidity"]
    implied_humidity = 100 * F.try_divide(
        "vp", saturation_pressure_mbar(F.col("temperature"))
    )
    return (
        archive.filter(
            is_usable("temperature") & is_usable("vp") & is_usable("humidity")
        )
        .select("payload_id", "station_id", "timestamp_utc", *sensor_columns)
        .withColumn("implied_humidity", implied_humidity)
        .filter(F.abs(F.col("implied_humidity") - F.col("humidity")) > max_difference)
    )


def maintenance_report(
    archive: DataFrame, low_battery_v: float = 11.5, max_tilt_deg: float = 2.0
) -> DataFrame:
    """Report minimum battery voltage and median tilt per station and day, with threshold flags."""
    group_keys = ["station_id", "utc_date"]
    # One aggregation covers all three sensors. A dummy fourth one keeps days with no readings.
    with_dummy = dated(archive).withColumn("reported", F.lit(0.0))
    readings = usable_readings(
        with_dummy, group_keys, ["batt_v", *_TILT_COLUMNS, "reported"]
    )

    def get_sensor_stat(sensor: str, statistic: str) -> Column:
        return F.max(F.when(F.col("column_name") == sensor, F.col(statistic)))

    medians = (
        get_sensor_stat(tilt, "lower_middle").alias(f"{tilt}_median")
        for tilt in _TILT_COLUMNS
    )
    max_abs_tilt = F.greatest(*(F.abs(f"{tilt}_median") for tilt in _TILT_COLUMNS))
    flags = {
        "low_battery": F.col("batt_min") < low_battery_v,
        "off_level": max_abs_tilt > max_tilt_deg,
    }
    return (
        order_statistics(readings, [*group_keys, "column_name"], "reading")
        .groupBy(*group_keys)
        .agg(get_sensor_stat("batt_v", "least").alias("batt_min"), *medians)
        .withColumns(flags)
        .fillna(False, list(flags))
    )

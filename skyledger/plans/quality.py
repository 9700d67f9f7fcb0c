"""Queries that validate, clean and backfill the observation archive."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import archive
from skyledger.operators import coverage, quality, spatial
from skyledger.scratch import materialize, new_scratch_path
from skyledger.sources.feeds import Network


def backfill_dewpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill dew point in a copy of the archive and return it with each row's vapour pressure."""
    backfilled_df = archive.backfill_dewpoint(
        Network(spark, folder).archive(), new_scratch_path(spark, "archive")
    )
    return backfilled_df.select(
        "payload_id", "station_id", "timestamp_utc", "vp", "dewpoint_temp"
    )


def dedupe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the archive by station and timestamp, flagging conflicting duplicates."""
    return archive.dedupe_archive(
        Network(spark, folder).archive(), new_scratch_path(spark, "archive")
    )


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cleaned copy of the archive and return the out-of-range readings removed from it."""
    network = Network(spark, folder)
    target_path = new_scratch_path(spark, "archive")
    report_path = new_scratch_path(spark, "flagged-readings")
    return archive.clean_archive(
        network.archive(), network.sensor_fields(), target_path, report_path
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a station's expected observations are missing."""
    network = Network(spark, folder)
    return coverage.find_reporting_gaps(network.archive(), network.stations())


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of expected reports received per registered station and day."""
    network = Network(spark, folder)
    return coverage.daily_completeness(network.archive(), network.stations())


def station_maintenance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag low batteries and tilted masts per station and day."""
    return quality.maintenance_report(Network(spark, folder).archive())


def temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find temperatures that deviate sharply from both the previous and the next reading."""
    return quality.find_temperature_spikes(Network(spark, folder).archive())


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a sensor reported a constant value."""
    return quality.stuck_sensors(Network(spark, folder).archive())


def humidity_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose humidity, vapour pressure and temperature are inconsistent."""
    return quality.find_humidity_mismatches(Network(spark, folder).archive())


def resample_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each station's temperature to ten-minute intervals, filling gaps up to an hour."""
    return coverage.resample(Network(spark, folder).archive(), "temperature")


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's five nearest neighbours within 50 km."""
    return spatial.nearest_stations(Network(spark, folder).stations())


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hourly temperatures with nearby stations to find faulty or badly sited sensors."""
    neighbours_df = materialize(nearest_stations(spark, folder))
    return spatial.compare_with_neighbours(
        Network(spark, folder).archive(), neighbours_df
    )

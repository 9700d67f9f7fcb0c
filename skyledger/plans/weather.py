"""Queries for weather statistics and events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import archive
from skyledger.operators import pressure, rain, rollups, spatial, wind
from skyledger.plans.images import downloads_of
from skyledger.scratch import new_scratch_path
from skyledger.sources.feeds import Network
from skyledger.sources.table import Load, Table


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the archive by station and hour, and return the stored rollup table."""
    return archive.roll_up_hours(
        Network(spark, folder).archive(), new_scratch_path(spark, "hourly")
    )


def daily_rollup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the archive's daily statistics, then merge in morning and afternoon message batches."""
    network = Network(spark, folder)
    target_path = new_scratch_path(spark, "daily-statistics")
    archive.start_daily_statistics(network.archive(), target_path)
    messages_df = network.messages()
    dictionary = network.dictionary()
    is_morning = F.hour("received_at") < 12
    for batch_name, predicate in (
        ("mornings", is_morning),
        ("afternoons", ~is_morning),
    ):
        archive.update_daily_statistics(
            messages_df.filter(predicate), target_path, Load(batch_name), dictionary
        )
    metric_columns = ["readings", "value_min", "value_max", "value_mean"]
    return (
        Table(spark, target_path)
        .read()
        .select("station_id", "utc_date", "column_name", *metric_columns)
    )


def daily_climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a climate summary per station and local day."""
    network = Network(spark, folder)
    return rollups.daily_climate(network.archive(), network.stations())


def daily_solar_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute solar energy per station and local day, with the duration that the readings cover."""
    network = Network(spark, folder)
    return rollups.daily_solar_energy(network.archive(), network.stations())


def daily_network_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten hottest, coldest and gustiest stations of each day."""
    network = Network(spark, folder)
    return rollups.network_extremes(network.archive(), network.stations())


def approx_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate network-wide daily quantiles per sensor, for setting data quality thresholds."""
    return rollups.reading_quantiles(Network(spark, folder).archive())


def gridded_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate hourly temperatures onto a quarter-degree grid."""
    network = Network(spark, folder)
    return spatial.gridded_temperature(network.archive(), network.stations())


def wind_vector_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the vector mean wind per station and hour."""
    return wind.vector_means(Network(spark, folder).archive())


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's wind frequency by direction and speed class."""
    return wind.wind_rose(Network(spark, folder).archive())


def pressure_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pressure reading with its change over the previous three hours."""
    return pressure.pressure_tendency(Network(spark, folder).archive())


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Group each station's rainfall into events, with their duration and depth."""
    return rain.rain_events(Network(spark, folder).archive())


def rain_events_with_charts(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each rain event to the latest pressure chart harvested before it began."""
    network = Network(spark, folder)
    events_df = rain.rain_events(network.archive())
    return rain.join_events_to_charts(
        events_df, network.stations(), downloads_of(network)
    )


def peak_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's peak rainfall over rolling ten-minute, hour and day windows."""
    return rain.peak_rainfall(Network(spark, folder).archive())


def storm_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Track storm systems across the network as connected components of wet grid cells."""
    network = Network(spark, folder)
    return rain.storm_systems(network.archive(), network.stations())

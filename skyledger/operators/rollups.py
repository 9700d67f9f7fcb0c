"""Hourly and daily summaries of observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.readings import (
    dewpoint,
    is_non_negative,
    is_usable,
    usable_reading,
)
from skyledger.functions.times import (
    HOUR_S,
    clock_offset,
    dated,
    hour_start,
    micros_between,
    utc_date,
)
from skyledger.operators.joins import with_station_columns
from skyledger.operators.readings import time_series, usable_readings
from skyledger.operators.sequences import Ordering, with_adjacent_rows
from skyledger.sensors import READING_COLUMNS

_SENSOR_DAY_KEYS = ["station_id", "utc_date", "column_name"]

# Upper bound on plausible vapour pressure in surface air on Earth.
_MAX_VAPOUR_MBAR = 80

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The KLL sketch is exact below this many values, with a rank error of about 0.04% above it.
_SKETCH_SIZE = 8192


def hourly_rollup(archive: DataFrame) -> DataFrame:
    """Aggregate by station and hour, ignoring unusable values in each column independently."""
    temperature = usable_reading("temperature")
    return archive.groupBy("station_id", hour_start()).agg(
        F.count("*").alias("row_count"),
        F.count(temperature).alias("temperature_count"),
        F.avg(temperature).alias("temperature_mean"),
        F.min(temperature).alias("temperature_min"),
        F.max(temperature).alias("temperature_max"),
        F.avg(usable_reading("humidity")).alias("humidity_mean"),
        F.avg(usable_reading("atmospheric_pressure")).alias("pressure_mean"),
        F.avg(usable_reading("wind_speed")).alias("wind_speed_mean"),
        F.max(usable_reading("windspdmax")).alias("gust_max"),
        F.sum(usable_reading("precipitation")).alias("rain_mm"),
    )


def daily_statistics(observations: DataFrame) -> DataFrame:
    """Compute count, min, max, sum and mean of usable values per station, day and column."""
    return (
        usable_readings(dated(observations), ["station_id", "utc_date"])
        .groupBy(*_SENSOR_DAY_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.min("reading").alias("value_min"),
            F.max("reading").alias("value_max"),
            F.sum("reading").alias("value_sum"),
        )
        .withColumn("value_mean", F.col("value_sum") / F.col("readings"))
    )


def add_daily_statistics(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two :func:`daily_statistics` results into statistics over their combined inputs."""
    return (
        stored.unionByName(new)
        .groupBy(*_SENSOR_DAY_KEYS)
        .agg(
            F.sum("readings").alias("readings"),
            F.min("value_min").alias("value_min"),
            F.max("value_max").alias("value_max"),
            F.sum("value_sum").alias("value_sum"),
        )
        .withColumn("value_mean", F.col("value_sum") / F.col("readings"))
    )


def _earliest_extreme(column: str, time_column: str, *, highest: bool) -> Column:
    """Aggregate to the highest or lowest usable ``reading`` and its earliest ``observed_at``."""
    reading = F.col(column)
    ranked = F.struct(
        (-reading if highest else reading).alias("rank"),
        F.col(time_column).alias("observed_at"),
        reading.alias("reading"),
    )
    return F.min(F.when(is_usable(column), ranked))


def _with_local_time(df: DataFrame, stations: DataFrame) -> DataFrame:
    local_time = F.col("timestamp_utc") + clock_offset(F.col("utc_offset_min"))
    return (
        with_station_columns(df, stations, "utc_offset_min")
        .withColumn("local_time", local_time)
        .withColumn("local_date", F.to_date("local_time"))
    )


def daily_climate(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize temperature extremes, dew point, rainfall and gusts per station and local date."""
    coldest = _earliest_extreme("temperature", "local_time", highest=False)
    hottest = _earliest_extreme("temperature", "local_time", highest=True)
    vapour_mbar = F.col("vp")
    plausible_dewpoint = F.when(
        (vapour_mbar > 0) & (vapour_mbar <= _MAX_VAPOUR_MBAR), dewpoint(vapour_mbar)
    )
    return (
        _with_local_time(archive, stations)
        .groupBy("station_id", "local_date")
        .agg(
            F.count("*").alias("row_count"),
            coldest["reading"].alias("temperature_min"),
            coldest["observed_at"].alias("min_time"),
            hottest["reading"].alias("temperature_max"),
            hottest["observed_at"].alias("max_time"),
            F.avg(plausible_dewpoint).alias("dewpoint_mean"),
            F.sum(usable_reading("precipitation")).alias("rain_mm"),
            F.max(usable_reading("windspdmax")).alias("gust_max"),
        )
    )


def daily_solar_energy(
    archive: DataFrame, stations: DataFrame, max_gap_s: int = 2 * HOUR_S
) -> DataFrame:
    """Integrate solar flux per local day (trapezoidal rule), skipping gaps over ``max_gap_s``."""
    flux_column = "solar_flux_density_wm2"
    series = time_series(
        archive.filter(is_non_negative(flux_column)), flux_column
    ).drop("payload_id")
    ordering = Ordering.by_time(["station_id"], "timestamp_utc")
    length_s = micros_between(F.col("timestamp_utc"), F.col("next.timestamp_utc")) / 1e6
    segments = (
        with_adjacent_rows(series, ordering, "timestamp_utc", flux_column)
        .withColumn("length_s", length_s)
        .filter(F.col("length_s") <= max_gap_s)
    )
    joules = (F.col(flux_column) + F.col(f"next.{flux_column}")) / 2 * F.col("length_s")
    return (
        _with_local_time(segments, stations)
        .groupBy("station_id", "local_date")
        .agg(
            F.count("*").alias("segments"),
            F.sum("length_s").alias("covered_s"),
            F.sum(joules / 1e6).alias("energy_mj"),
        )
    )


def network_extremes(
    archive: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each day's hottest, coldest and gustiest stations, breaking ties by lowest id."""
    categories = {
        "hottest": _earliest_extreme("temperature", "timestamp_utc", highest=True),
        "coldest": _earliest_extreme("temperature", "timestamp_utc", highest=False),
        "gustiest": _earliest_extreme("windspdmax", "timestamp_utc", highest=True),
    }
    # Spark applies the top-N limit on this window within each task, before the shuffle by day.
    rank_window = Window.partitionBy("utc_date", "category").orderBy(
        "extreme.rank", "station_id"
    )
    return (
        archive.groupBy(utc_date(), "station_id")
        .agg(*(extreme.alias(name) for name, extreme in categories.items()))
        .unpivot(["utc_date", "station_id"], list(categories), "category", "extreme")
        .filter(F.col("extreme").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(stations.select("station_id", "station_name"), "station_id", "left")
        .select(
            "utc_date",
            "category",
            "place",
            "station_id",
            "station_name",
            "extreme.reading",
            "extreme.observed_at",
        )
    )


def reading_quantiles(archive: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of every reading column across all stations.

    Sketches are built before unpivoting to keep the number of groups per task small. Each day's
    sketches are then merged in two stages, so that no single task receives all of them.
    """
    num_buckets = archive.sparkSession.sparkContext.defaultParallelism
    sketches = (
        F.kll_sketch_agg_double(usable_reading(c), _SKETCH_SIZE).alias(c)
        for c in READING_COLUMNS
    )
    reading_count = F.kll_sketch_get_n_double("sketch")
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    )
    return (
        archive.withColumn("merger", F.spark_partition_id() % num_buckets)
        .groupBy(utc_date(), "merger")
        .agg(*sketches)
        .unpivot("utc_date", list(READING_COLUMNS), "column_name", "sketch")
        .groupBy("column_name", "utc_date")
        .agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .filter(reading_count > 0)
        .select("column_name", "utc_date", reading_count.alias("readings"), *quantiles)
    )

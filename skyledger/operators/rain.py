"""Rainfall events, peak intensities, alerts and storm systems across the station network."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import wrap_cell
from skyledger.functions.readings import is_positive
from skyledger.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    epoch_hour,
    hour_start,
    period_start,
    seconds_interval,
)
from skyledger.operators.components import connected_components
from skyledger.operators.downloads import is_saved
from skyledger.operators.joins import asof_join, with_station_columns
from skyledger.operators.links import CHART_PAGE
from skyledger.operators.sequences import BLOCK_S, sessionize
from skyledger.operators.spatial import filter_located_stations
from skyledger.scratch import materialize

ALERT_WINDOW_S = HOUR_S
_ALERT_STEP_S = 15 * MINUTE_S

_CELLS_PER_DEGREE = 4
_LONGITUDE_CELL_COUNT = 360 * _CELLS_PER_DEGREE

# Adjacency is symmetric, so only half of the 26 (hour, latitude, longitude) offsets are needed.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def filter_rain_rows(observations: DataFrame) -> DataFrame:
    """Return the station, timestamp and precipitation of rows with positive precipitation."""
    rain_rows = observations.filter(is_positive("precipitation"))
    return rain_rows.select("station_id", "timestamp_utc", "precipitation")


def rain_events(archive: DataFrame, dry_s: int = 6 * HOUR_S) -> DataFrame:
    """Sessionize each station's rainfall into events separated by dry gaps over ``dry_s``."""
    spans = (
        filter_rain_rows(archive)
        .groupBy("station_id", period_start("timestamp_utc", dry_s).alias("period"))
        .agg(
            F.min("timestamp_utc").alias("start"),
            F.max("timestamp_utc").alias("end"),
            F.count("*").alias("readings"),
            F.sum("precipitation").alias("rain_mm"),
            F.max("precipitation").alias("largest"),
        )
    )
    return (
        sessionize(spans, ["station_id"], dry_s)
        .groupBy("station_id", "session")
        .agg(
            F.min("start").alias("event_start"),
            F.max("end").alias("event_end"),
            F.sum("readings").alias("wet_readings"),
            F.sum("rain_mm").alias("rain_mm"),
            F.max("largest").alias("largest_reading_mm"),
        )
        .drop("session")
    )


def join_events_to_charts(
    events: DataFrame,
    stations: DataFrame,
    downloads: DataFrame,
    max_age_s: int = 12 * HOUR_S,
) -> DataFrame:
    """Join each rain event to the latest pressure chart saved for its site as of its start."""
    charts = downloads.filter(is_saved() & (F.col("page_rank") == CHART_PAGE)).select(
        "site_id", "fetched_at", "run_id", "img_pos", "url", "content_sha256"
    )
    events = events.select("station_id", "event_start", "rain_mm")
    return asof_join(
        materialize(with_station_columns(events, stations, "site_id")),
        materialize(charts),
        ["site_id"],
        left_time=F.col("event_start"),
        right_time="fetched_at",
        tolerance_s=max_age_s,
        prefer=F.struct("run_id", -F.col("img_pos")),
    ).select(
        *events.columns,
        "match.run_id",
        F.col("match.fetched_at").alias("chart_time"),
        F.col("match.url").alias("chart_url"),
        "match.content_sha256",
    )


def peak_rainfall(
    archive: DataFrame, durations_s: Sequence[int] = (10 * MINUTE_S, HOUR_S, DAY_S)
) -> DataFrame:
    """Return each station's maximum rainfall over a sliding window of each duration.

    Each reading adds a positive delta at its timestamp and a negative delta one duration later,
    so the peak is the maximum running total of the deltas. Time blocks are summed in parallel,
    and each is reduced to its net change and its local maximum.
    """
    time = F.col("timestamp_utc")
    rain = F.col("precipitation")
    window_deltas = F.stack(
        F.lit(2), time, rain, time + seconds_interval(F.col("duration_s")), -rain
    )
    series_keys = ["station_id", "duration_s"]
    block_window = Window.partitionBy(*series_keys, "block").orderBy("time")
    blocks = (
        filter_rain_rows(archive)
        .withColumn("duration_s", F.explode(F.lit(list(durations_s))))
        .select(*series_keys, window_deltas.alias("time", "change"))
        .groupBy(*series_keys, "time")
        .agg(F.sum("change").alias("change"))
        .withColumn("block", period_start("time", BLOCK_S))
        .withColumn("level", F.sum("change").over(block_window))
        .groupBy(*series_keys, "block")
        .agg(F.sum("change").alias("net"), F.max("level").alias("highest"))
    )
    prior_total = F.sum("net").over(
        Window.partitionBy(*series_keys).orderBy("block")
    ) - F.col("net")
    # Take a running maximum so that rounding errors cannot give a longer duration a lower peak.
    duration_window = Window.partitionBy("station_id").orderBy("duration_s")
    return (
        blocks.repartition("station_id")
        .withColumn("peak", prior_total + F.col("highest"))
        .groupBy(*series_keys)
        .agg(F.max(F.max("peak")).over(duration_window).alias("rain_mm"))
    )


def rain_alerts(rain_rows: DataFrame, threshold_mm: float) -> DataFrame:
    """Return the sliding one-hour windows in which a station's rainfall reaches ``threshold_mm``.

    ``rain_rows`` is the output of :func:`filter_rain_rows` and is deduplicated before summing.
    """
    window = F.window(
        "timestamp_utc", f"{ALERT_WINDOW_S} seconds", f"{_ALERT_STEP_S} seconds"
    )
    return (
        rain_rows.distinct()
        .groupBy("station_id", window["start"].alias("window_start"))
        .agg(
            F.count("*").alias("wet_readings"),
            F.round(F.sum("precipitation"), 6).alias("rain_mm"),
        )
        .filter(F.col("rain_mm") >= threshold_mm)
    )


def _cell_id(hour: Column, lat_cell: Column, lon_cell: Column) -> Column:
    """Encode a cell as an integer that sorts by hour, then latitude, then longitude."""
    return (
        hour * _LONGITUDE_CELL_COUNT + lat_cell
    ) * _LONGITUDE_CELL_COUNT + wrap_cell(lon_cell, _LONGITUDE_CELL_COUNT)


def storm_systems(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize storm systems: connected components of quarter-degree, one-hour cells with rain."""
    lat_cell = F.floor(F.col("latitude") * _CELLS_PER_DEGREE).cast("int")
    lon_cell = wrap_cell(
        F.floor(F.col("longitude") * _CELLS_PER_DEGREE).cast("int"),
        _LONGITUDE_CELL_COUNT,
    )
    hour = epoch_hour(F.col("hour_start"))
    lat = F.col("lat_cell")
    lon = F.col("lon_cell")
    hourly_rain = (
        filter_rain_rows(archive)
        .groupBy("station_id", hour_start())
        .agg(F.sum("precipitation").alias("rain_mm"))
    )
    cell_columns = [lat_cell.alias("lat_cell"), lon_cell.alias("lon_cell")]
    located_rain = with_station_columns(
        hourly_rain, filter_located_stations(stations), *cell_columns, how="inner"
    )
    rain = materialize(located_rain.withColumn("node", _cell_id(hour, lat, lon)))

    cells = rain.select("node", "hour_start", "lat_cell", "lon_cell").distinct()
    offset = F.col("step")
    edges = (
        cells.withColumn(
            "step", F.explode(F.lit([list(offset) for offset in _NEIGHBOUR_OFFSETS]))
        )
        .select(
            F.col("node").alias("a"),
            _cell_id(hour + offset[0], lat + offset[1], lon + offset[2]).alias("b"),
        )
        .join(cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    return (
        rain.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("system"))
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.min_by("lat_cell", "node").alias("lat_cell"),
            F.min_by("lon_cell", "node").alias("lon_cell"),
            F.max("hour_start").alias("last_hour"),
            F.count_distinct("node").alias("cells"),
            F.count_distinct("station_id").alias("stations"),
            F.sum("rain_mm").alias("rain_mm"),
        )
        .drop("system")
    )

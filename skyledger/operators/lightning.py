"""Group lightning reports into episodes per forecast area.

Episodes are built from *partials*: partial aggregates per station and episode. Partials can be
merged again when a late report bridges two episodes, whereas a distinct station count cannot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.readings import is_positive
from skyledger.functions.times import MINUTE_S, period_start
from skyledger.operators.joins import prepare_for_skew_join
from skyledger.operators.sequences import sessionize

# An episode ends when the gap between reports exceeds this threshold.
EPISODE_GAP_S = 30 * MINUTE_S


def _episode_period(time_col: str) -> Column:
    return period_start(time_col, EPISODE_GAP_S).alias("period")


def aggregate_station_partials(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate lightning reports per station and half hour, for stations assigned to an area."""
    return (
        observations.filter(is_positive("strikes"))
        .groupBy("station_id", _episode_period("timestamp_utc"))
        .agg(
            F.min("timestamp_utc").alias("start"),
            F.max("timestamp_utc").alias("end"),
            F.count("*").alias("reports"),
            F.sum("strikes").alias("strikes"),
            F.min(F.when(is_positive("dist"), F.col("dist"))).alias("nearest_km"),
        )
        .drop("period")
        .join(stations.select("station_id", "site_id").dropna(), "station_id")
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partials into one row per episode and station, with the episode's ``start``/``end``.

    Partials that start in the same half hour always belong to the same episode, so sessionization
    runs on one row per area and half hour, regardless of how many stations the area has.
    """
    partials = partials.select("*", _episode_period("start"))
    periods = partials.groupBy("site_id", "period").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    episode_window = Window.partitionBy("site_id", "session")
    episode_bounds = sessionize(periods, ["site_id"], EPISODE_GAP_S).withColumns(
        {
            "start": F.min("start").over(episode_window),
            "end": F.max("end").over(episode_window),
        }
    )
    return (
        partials.drop("start", "end")
        .join(prepare_for_skew_join(episode_bounds), ["site_id", "period"])
        .groupBy("site_id", "station_id", "start", "end")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("strikes").alias("strikes"),
            F.min("nearest_km").alias("nearest_km"),
        )
    )


def summarize_episodes(merged_partials: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`merge_partials` to one row per episode."""
    start = F.col("start").alias("episode_start")
    end = F.col("end").alias("episode_end")
    return merged_partials.groupBy("site_id", start, end).agg(
        F.sum("reports").alias("reports"),
        F.count("*").alias("stations"),
        F.sum("strikes").alias("strikes"),
        F.min("nearest_km").alias("nearest_km"),
    )

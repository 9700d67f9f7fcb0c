"""Estimate each station's constant temperature bias relative to its forecast area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_hour
from skyledger.operators.joins import with_station_columns
from skyledger.operators.readings import hourly_temperature
from skyledger.scratch import materialize, eager_shuffle_cleanup, stored

_SITE_HOUR_KEYS = ["site_id", "hour"]


def fit_temperature_bias(
    archive: DataFrame, stations: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit ``hourly temperature = area signal + station bias`` by alternating least squares.

    Only hours reported by at least two stations in an area are informative about bias. Area signals
    are partially aggregated before the shuffle, so an area can have any number of stations. They
    are materialized in each iteration, which lets Spark split skewed hours. They grow with the
    archive, so they are never broadcast, which would collect them on the driver in every iteration.
    """
    hour = epoch_hour(F.col("hour_start")).alias("hour")
    temperature = F.col("temperature")
    hourly = hourly_temperature(archive).select("station_id", hour, temperature)
    hourly = with_station_columns(
        hourly, stations.dropna(subset="site_id"), "site_id", how="inner"
    )
    hourly = materialize(hourly)

    station_bias = F.avg(temperature - F.col("signal"))
    signal = F.avg(temperature - F.col("bias")).alias("signal")
    with_bias = hourly.withColumn("bias", F.lit(0.0))
    for _ in range(iterations):
        with eager_shuffle_cleanup(archive.sparkSession):
            signals = with_bias.groupBy(*_SITE_HOUR_KEYS).agg(
                signal, F.count("*").alias("stations")
            )
            signals = stored(signals.filter(F.col("stations") >= 2), "signals")
        with_signal = hourly.join(signals.hint("merge"), _SITE_HOUR_KEYS)
        with_bias = with_signal.withColumn(
            "bias", station_bias.over(Window.partitionBy("station_id"))
        )
    return with_signal.groupBy("station_id", "site_id").agg(
        F.count("*").alias("hours"), station_bias.alias("bias")
    )

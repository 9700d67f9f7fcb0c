"""Wind aggregations: vector means and wind rose frequencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.readings import is_non_negative
from skyledger.functions.times import hour_start

# Lower bounds in m/s of speed classes 1 to 4; class 0 is calm.
_SPEED_BIN_EDGES = (0.5, 2, 5, 10)
_NUM_SECTORS = 16
_CALM_SECTOR = -1

# A mean vector below this magnitude is rounding error, so its direction is undefined.
_SPEED_EPSILON_M_S = 1e-9


def _filter_valid_wind(archive_df: DataFrame) -> DataFrame:
    return archive_df.filter(
        is_non_negative("wind_speed") & F.col("wind_direction").between(0, 360)
    )


def vector_means(archive_df: DataFrame) -> DataFrame:
    """Compute the hourly vector mean wind per station, so 350 and 10 degrees average to north."""
    speed = F.col("wind_speed")
    angle = F.radians("wind_direction")
    east = F.avg(speed * F.sin(angle))
    north = F.avg(speed * F.cos(angle))
    magnitude = F.hypot(east, north)
    bearing = F.round(F.degrees(F.atan2(east, north)) + 360, 3)
    return (
        _filter_valid_wind(archive_df)
        .groupBy("station_id", hour_start())
        .agg(
            F.count("*").alias("readings"),
            F.avg(speed).alias("scalar_speed"),
            F.when(magnitude >= _SPEED_EPSILON_M_S, magnitude)
            .otherwise(0.0)
            .alias("vector_speed"),
            F.when(magnitude >= _SPEED_EPSILON_M_S, F.round(bearing % 360, 3)).alias(
                "vector_direction"
            ),
        )
    )


def wind_rose(archive_df: DataFrame) -> DataFrame:
    """Compute wind frequency by station, speed class and sector (16 sectors, 0 is north)."""
    sector_width = 360 / _NUM_SECTORS
    compass_sector = (
        F.floor((F.col("wind_direction") + sector_width / 2) / sector_width)
        % _NUM_SECTORS
    )
    speed_class = sum(
        (F.col("wind_speed") >= edge).cast("int") for edge in _SPEED_BIN_EDGES
    )
    sector = (
        F.when(speed_class == 0, _CALM_SECTOR).otherwise(compass_sector).cast("int")
    )
    station_total = F.sum("readings").over(Window.partitionBy("station_id"))
    return (
        _filter_valid_wind(archive_df)
        .groupBy("station_id", sector.alias("sector"), speed_class.alias("speed_class"))
        .agg(F.count("*").alias("readings"))
        .withColumn("share", F.col("readings") / station_total)
    )

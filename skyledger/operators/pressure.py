"""Changes in atmospheric pressure over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import is_usable
from skyledger.functions.times import HOUR_S, MINUTE_S, seconds_interval
from skyledger.operators.joins import asof_join


def pressure_tendency(
    archive: DataFrame, lookback_s: int = 3 * HOUR_S, tolerance_s: int = 30 * MINUTE_S
) -> DataFrame:
    """Compute each usable pressure's change since the latest one at least ``lookback_s`` earlier.

    The change is null if that reading is more than ``lookback_s + tolerance_s`` seconds earlier.
    """
    pressures = archive.filter(is_usable("atmospheric_pressure")).select(
        "payload_id", "station_id", "timestamp_utc", "atmospheric_pressure"
    )
    return asof_join(
        pressures,
        pressures,
        ["station_id"],
        left_time=F.col("timestamp_utc") - seconds_interval(lookback_s),
        right_time="timestamp_utc",
        tolerance_s=tolerance_s,
        prefer=F.col("payload_id"),
    ).select(
        *pressures.columns,
        F.col("match.payload_id").alias("earlier_payload_id"),
        (F.col("atmospheric_pressure") - F.col("match.atmospheric_pressure")).alias(
            "change_mbar"
        ),
    )

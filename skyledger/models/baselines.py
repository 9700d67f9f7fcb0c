"""Per-station sensor baselines, computed by iterative sigma clipping until convergence.

Each sensor's distinct values are sorted and split into task-sized buckets. Clipping moves inwards
from both ends, so a task needs individual values only for the two boundary buckets and partial
sums for the rest. If a clipping bound moves into another bucket, an additional Spark pass supplies
that bucket's values.

Every double is an integer multiple of 2 ** -1074, so sums use fixed-point integers. These neither
overflow nor round, which makes the results independent of how the values were bucketed.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.limits import max_task_rows
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import usable_readings
from skyledger.scratch import materialize

_CLIP_SIGMAS = 3
_TOLERANCE = 1e-9
_FIXED_POINT_SCALE = 2**1074

_SENSOR_KEYS = ["station_id", "column_name"]
_STATE_TYPE = pa.struct(
    {
        "rounds": pa.int32(),
        "kept": pa.int64(),
        **dict.fromkeys(
            ["value_mean", "value_stddev", "value_min", "value_max"], pa.float64()
        ),
    }
)
_STATE_DDL = (
    "rounds int, kept bigint, "
    "value_mean double, value_stddev double, value_min double, value_max double"
)


def _to_fixed_point(value: float) -> int:
    numerator, denominator = value.as_integer_ratio()
    return numerator * (_FIXED_POINT_SCALE // denominator)


def _round_down_to_float(value: int) -> float:
    nearest = value / _FIXED_POINT_SCALE
    return (
        nearest
        if _to_fixed_point(nearest) <= value
        else math.nextafter(nearest, -math.inf)
    )


def _to_partial_stats(entry: dict) -> tuple[int, ...]:
    """Return the min, max, count, sum and sum of squares for one distinct value."""
    value = _to_fixed_point(entry["reading"])
    count = entry["copies"]
    return value, value, count, count * value, count * value * value


def _sigma_clip(
    rounds: int, value_min: float, value_max: float, buckets: list[dict]
) -> dict:
    """Resume sigma clipping within the given range. A result without ``kept`` needs another pass."""
    partials = []
    for bucket in buckets:
        if bucket["tally"] is None:
            partials.append(
                (
                    _to_fixed_point(bucket["low"]),
                    _to_fixed_point(bucket["high"]),
                    *map(int, bucket["sums"]),
                )
            )
        else:
            remaining = (
                entry
                for entry in bucket["tally"]
                if value_min <= entry["reading"] <= value_max
            )
            partials += map(_to_partial_stats, remaining)
    lows, highs, *sums = zip(*sorted(partials))
    prefix_sums = [[0, *accumulate(column)] for column in sums]
    start, end = 0, len(partials)
    while True:
        count, total, sum_squares = (
            column[end] - column[start] for column in prefix_sums
        )
        scaled_stddev = math.isqrt(count * sum_squares - total * total)
        scaled_margin = _CLIP_SIGMAS * scaled_stddev + count * _to_fixed_point(
            _TOLERANCE
        )
        low = max(-((scaled_margin - total) // count), lows[start])
        high = min((total + scaled_margin) // count, highs[end - 1])
        state = {
            "value_min": 0.0 - _round_down_to_float(-low),
            "value_max": _round_down_to_float(high),
        }
        if (low, high) == (lows[start], highs[end - 1]):
            moments = {
                "value_mean": total / (count * _FIXED_POINT_SCALE),
                "value_stddev": scaled_stddev / (count * _FIXED_POINT_SCALE),
            }
            return state | moments | {"rounds": rounds, "kept": count}
        rounds, start, end = (
            rounds + 1,
            bisect_left(highs, low),
            bisect_right(lows, high),
        )
        if lows[start] < low or highs[end - 1] > high:
            return state | {"rounds": rounds}


def _bucket_values(value_counts: DataFrame) -> DataFrame:
    """Bucket sorted values into ``low``-``high`` ranges with value counts (``tally``) and ``sums``."""

    @F.arrow_udf("array<string>")
    def compute_sums(bucket_counts: pa.Array) -> pa.Array:
        bucket_stats = (
            list(zip(*map(_to_partial_stats, entries.as_py())))[2:]
            for entries in bucket_counts
        )
        return pa.array(
            [[str(sum(column)) for column in stats] for stats in bucket_stats]
        )

    sort_keys = [*_SENSOR_KEYS, "reading"]
    bucket_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(max_task_rows(value_counts))
    )
    return (
        materialize(
            value_counts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )
        .withColumn("run", bucket_id)
        .groupBy(*_SENSOR_KEYS, "run")
        .agg(
            F.min("reading").alias("low"),
            F.max("reading").alias("high"),
            F.sum("copies").alias("copies"),
            F.collect_list(F.struct("reading", "copies")).alias("tally"),
        )
        .withColumn("sums", compute_sums("tally"))
    )


def _run_clipping_pass(buckets: DataFrame, states: DataFrame) -> DataFrame:
    @F.arrow_udf(_STATE_DDL)
    def clip(sensors: pa.Array) -> pa.Array:
        return pa.array(
            [_sigma_clip(*sensor.as_py().values()) for sensor in sensors], _STATE_TYPE
        )

    low, high, value_min, value_max = map(
        F.col, ("low", "high", "value_min", "value_max")
    )
    boundary_counts = F.when(
        (low <= value_min) | (high >= value_max), F.col("tally")
    ).alias("tally")
    return (
        join_lookup(buckets, states, _SENSOR_KEYS)
        .filter((high >= value_min) & (low <= value_max))
        .groupBy(*_SENSOR_KEYS, "total", "rounds", value_min, value_max)
        .agg(F.collect_list(F.struct(low, high, "sums", boundary_counts)).alias("runs"))
        .select(
            *_SENSOR_KEYS,
            "total",
            clip(F.struct("rounds", value_min, value_max, "runs")).alias("state")
        )
        .select(*_SENSOR_KEYS, "total", "state.*")
    )


def clipped_baselines(
    archive: DataFrame,
    columns: Sequence[str] = ("temperature", "atmospheric_pressure", "wind_speed"),
) -> DataFrame:
    """Return per-sensor statistics after iteratively removing outliers beyond three sigma."""
    readings = usable_readings(archive, ["station_id"], columns)
    value_counts = readings.groupBy(*_SENSOR_KEYS, "reading").agg(
        F.count("*").alias("copies")
    )
    buckets = materialize(_bucket_values(value_counts))
    pending = buckets.groupBy(*_SENSOR_KEYS).agg(
        F.sum("copies").alias("total"),
        F.lit(0).alias("rounds"),
        F.min("low").alias("value_min"),
        F.max("high").alias("value_max"),
    )
    pass_results = []
    while not pass_results or not pending.isEmpty():
        pass_results.append(materialize(_run_clipping_pass(buckets, pending)))
        pending = pass_results[-1].filter(F.isnull("kept"))
    removed = (F.col("total") - F.col("kept")).alias("removed")
    converged = reduce(DataFrame.union, pass_results).filter(F.isnotnull("kept"))
    return converged.select(
        *_SENSOR_KEYS, "rounds", "kept", removed, *_STATE_TYPE.names[2:]
    )

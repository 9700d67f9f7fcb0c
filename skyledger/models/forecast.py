"""Short-range forecasts of temperature and rain.

A case is one station-hour sample. To avoid leakage, its features use only readings up to the end
of that hour, and it is used for training only if its label was known by the cutoff. Cases are built
from hourly aggregates, so a station's window partition has one row per hour at any message rate.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.readings import is_non_negative
from skyledger.functions.times import HOUR_S, epoch_hour, hour_start, seconds_interval
from skyledger.operators.joins import join_lookup, with_station_columns
from skyledger.scratch import materialize

_LEAD_HOURS = 3
_FEATURE_PREFIX = "feature_"


def _null_outside_range(name: str, low: float, high: float) -> Column:
    return F.when(F.col(name).between(low, high), F.col(name))


def _hour_window(start: int, end: int) -> WindowSpec:
    """Return a per-station window from ``start`` to ``end`` hours relative to the current row."""
    return Window.partitionBy("station_id").orderBy("hour").rangeBetween(start, end)


def _value_at_offset(name: str, offset_hours: int) -> Column:
    return F.max(name).over(_hour_window(offset_hours, offset_hours))


def _build_features(**features: Column) -> list[Column]:
    """Build feature columns, imputing nulls with 0. Inputs must be centred so that 0 is neutral."""
    return [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(_FEATURE_PREFIX + name)
        for name, value in features.items()
    ]


def _timestamp_literal(time: datetime) -> Column:
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def _train(
    estimator: Estimator,
    cases: DataFrame,
    cutoff: datetime,
    prior_labels: Sequence[float],
    path: str,
) -> None:
    """Fit and save a model. One zero-feature row per prior label allows fitting with no history."""
    feature_columns = [
        name for name in cases.columns if name.startswith(_FEATURE_PREFIX)
    ]
    history = cases.filter(F.col("known_at") <= _timestamp_literal(cutoff)).select(
        "label", *feature_columns
    )
    prior_rows = cases.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))), *(F.lit(0.0) for _ in feature_columns)
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    Pipeline(stages=[assembler, estimator]).fit(history.union(prior_rows)).save(path)


def _score(cases: DataFrame, since: datetime, path: str) -> DataFrame:
    return PipelineModel.load(path).transform(
        cases.filter(F.col("hour_start") >= _timestamp_literal(since))
    )


def temperature_cases(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Build hourly temperature cases with features and, if known, the value three hours later."""
    hourly = (
        archive.filter(F.col("temperature").between(-50, 60))
        .groupBy("station_id", hour_start())
        .agg(F.avg("temperature").alias("current_temperature"))
        .withColumn("hour", epoch_hour(F.col("hour_start")))
    )
    current = F.col("current_temperature")
    actual = F.col("actual_temperature")
    solar_offset_hours = F.coalesce(
        _null_outside_range("longitude", -180, 180) / 15, F.col("utc_offset_min") / 60
    )
    solar_phase = (F.hour("hour_start") + solar_offset_hours) * (2 * math.pi / 24)
    same_hour_window = (
        Window.partitionBy("station_id", F.hour("hour_start"))
        .orderBy("hour")
        .rangeBetween(-7 * 24, -24)
    )
    mean_change = F.avg("label").over(same_hour_window)
    features = _build_features(
        daily_sine=F.sin(solar_phase),
        daily_cosine=F.cos(solar_phase),
        twice_daily_sine=F.sin(2 * solar_phase),
        twice_daily_cosine=F.cos(2 * solar_phase),
        usual_change=mean_change,
        usual_change_unplaced=F.when(solar_phase.isNull(), mean_change),
        last_change=current - _value_at_offset("current_temperature", -1),
        above_last_day=current - F.avg(current).over(_hour_window(-23, 0)),
        above_usual=current - F.avg(current).over(same_hour_window),
    )
    return (
        with_station_columns(hourly, stations, "longitude", "utc_offset_min")
        .withColumn(
            "actual_temperature", _value_at_offset("current_temperature", _LEAD_HOURS)
        )
        .withColumn("label", actual - current)
        .withColumn(
            "known_at",
            F.col("hour_start") + seconds_interval((_LEAD_HOURS + 1) * HOUR_S),
        )
        .select(
            "station_id", "hour_start", current, actual, "label", "known_at", *features
        )
    )


def train_temperature_model(cases: DataFrame, cutoff: datetime, path: str) -> None:
    """Train and save a ridge regression of temperature change on labels known by ``cutoff``."""
    regression = LinearRegression(solver="normal", regParam=0.01)
    _train(regression, cases.dropna(subset="label"), cutoff, [0.0], path)


def forecast_temperature(cases: DataFrame, since: datetime, path: str) -> DataFrame:
    """Return the saved model's ``predicted_temperature`` for cases at or after ``since``."""
    return _score(cases, since, path).select(
        "station_id",
        "hour_start",
        "current_temperature",
        "actual_temperature",
        (F.col("current_temperature") + F.col("prediction")).alias(
            "predicted_temperature"
        ),
    )


def rain_cases(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a case per hour with rain data: features and, if known, whether the next hour is wet."""
    rain = F.col("precipitation")
    minute = F.minute("timestamp_utc")
    hourly = (
        archive.filter(is_non_negative("precipitation"))
        .groupBy("station_id", hour_start())
        .agg(
            F.bool_or(rain > 0).alias("wet_now"),
            (F.max(F.when(rain > 0, minute)) == F.max(minute)).alias("ends_wet"),
            F.sum(_null_outside_range("precipitation", 0, 100)).alias("rain_mm"),
            F.avg(_null_outside_range("humidity", 0, 100)).alias("humidity"),
            F.avg(_null_outside_range("atmospheric_pressure", 500, 1100)).alias(
                "pressure"
            ),
        )
        .withColumn("hour", epoch_hour(F.col("hour_start")))
    )
    hourly = materialize(with_station_columns(hourly, stations, "site_id"))
    area_stats = hourly.groupBy("site_id", "hour").agg(
        F.avg(F.col("wet_now").cast("int")).alias("area_wet"),
        (F.count_if("ends_wet") / F.count("*")).alias("area_ends_wet"),
    )
    features = _build_features(
        wet_now=F.col("wet_now"),
        ends_wet=F.col("ends_wet"),
        depth=F.log1p("rain_mm"),
        wet_before=_value_at_offset("wet_now", -1),
        depth_before=F.log1p(_value_at_offset("rain_mm", -1)),
        area_wet=F.col("area_wet"),
        area_ends_wet=F.col("area_ends_wet"),
        humidity=(F.col("humidity") - 70) / 30,
        pressure_change=F.tanh(F.col("pressure") - _value_at_offset("pressure", -3)),
    )
    return (
        join_lookup(hourly, area_stats, ["site_id", "hour"], "left")
        .withColumn("wet_next", _value_at_offset("wet_now", 1))
        .withColumn("label", F.col("wet_next").cast("double"))
        .withColumn("known_at", F.col("hour_start") + seconds_interval(2 * HOUR_S))
        .select(
            "station_id",
            "hour_start",
            "wet_now",
            "wet_next",
            "label",
            "known_at",
            *features
        )
    )


def train_rain_model(cases: DataFrame, cutoff: datetime, path: str) -> None:
    """Train and save a logistic regression of next-hour rain on labels known by ``cutoff``."""
    regression = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4)
    _train(regression, cases.dropna(subset="label"), cutoff, [0.0, 1.0], path)


def forecast_rain(cases: DataFrame, since: datetime, path: str) -> DataFrame:
    """Return the saved model's next-hour rain ``probability`` for cases at or after ``since``."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return _score(cases, since, path).select(
        "station_id", "hour_start", "wet_now", "wet_next", probability
    )

"""Queries that fit a model to the archive and return its estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import baselines, bias, calibration, forecast, regimes
from skyledger.scratch import materialize, new_scratch_path
from skyledger.sources.feeds import Network

# Train/test split: forecast models train on data before this time and are tested on data after it.
BACKTEST_CUTOFF = datetime(2025, 2, 28)


def clipped_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's normal temperature, pressure and wind ranges, excluding outliers."""
    return baselines.clipped_baselines(Network(spark, folder).archive())


def station_temperature_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each thermometer's constant bias relative to the regional temperature."""
    network = Network(spark, folder)
    return bias.fit_temperature_bias(network.archive(), network.stations())


def pyranometer_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each station's second pyranometer against its first."""
    return calibration.fit_pyranometer_calibration(Network(spark, folder).archive())


def multisensor_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each observation across its station's three thermometers."""
    return calibration.anomaly_scores(Network(spark, folder).archive())


def weather_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster station-days into four weather regimes."""
    return regimes.cluster_weather_regimes(Network(spark, folder).archive())


def temperature_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Train and save a model as of ``cutoff``; return later three-hour forecasts with actuals."""
    network = Network(spark, folder)
    model_path = new_scratch_path(spark, "temperature-model")
    samples_df = forecast.temperature_cases(network.archive(), network.stations())
    samples_df = materialize(samples_df.dropna(subset="actual_temperature"))
    forecast.train_temperature_model(samples_df, cutoff, model_path)
    return forecast.forecast_temperature(samples_df, cutoff, model_path)


def rain_nowcast(
    spark: SparkSession, folder: str, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Train and save a model as of ``cutoff``; return later rain probabilities with actuals."""
    network = Network(spark, folder)
    model_path = new_scratch_path(spark, "rain-model")
    samples_df = forecast.rain_cases(network.archive(), network.stations())
    samples_df = materialize(samples_df.dropna(subset="wet_next"))
    forecast.train_rain_model(samples_df, cutoff, model_path)
    return forecast.forecast_rain(samples_df, cutoff, model_path)

"""Accuracy of models and approximate aggregates, and independence of model fits from task size."""

import math
import random
import statistics
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import forecast
from skyledger.models.baselines import clipped_baselines
from skyledger.models.bias import fit_temperature_bias
from skyledger.operators.rollups import reading_quantiles
from skyledger.plans import messages, models, weather
from skyledger.plans.models import BACKTEST_CUTOFF
from skyledger.plans.statements import load_statement
from skyledger.scratch import stored
from skyledger.sensors import READING_COLUMNS
from skyledger.sources.feeds import Network
from tests import networks
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb

TEMPERATURE_CASES_SQL = load_statement("temperature_cases")
RAIN_CASES_SQL = load_statement("rain_cases")
HOLDOUT_FILTER = f"hour_start >= '{BACKTEST_CUTOFF}'"


@pytest.fixture(scope="module")
def predictable(spark, tmp_path_factory):
    """A synthetic week with a daily cycle, long showers, gaps, duplicates and invalid readings."""
    rng, rows = random.Random(1), []
    for station, hour in product(range(6), range(-120, 48)):
        readings = {
            "temperature": 15
            + 8 * math.sin((hour + 4 * station) * math.pi / 12)
            + rng.random(),
            "precipitation": float((hour + 5 * station) % 31 < 8),
        }
        invalid = dict.fromkeys(
            READING_COLUMNS, rng.choice([None, math.nan, math.inf, -7999.0])
        )
        for values in rng.choices(
            [readings] * 9 + [invalid], k=rng.choice([0, *[2] * 20])
        ):
            time = BACKTEST_CUTOFF + timedelta(hours=hour)
            rows.append((len(rows), station, time, *map(values.get, READING_COLUMNS)))
    stations = [(station, None, None, 0.0, 60.0 * station) for station in range(5)]
    tables = {"observation_archive": rows, "stations": stations}
    return Network(
        spark, networks.write(tmp_path_factory.mktemp("predictable"), tables)
    )


@pytest.fixture
def network(request):
    return request.getfixturevalue(request.param)


def parametrize_networks(*names):
    return pytest.mark.parametrize("network", names, indirect=True)


def run_backtest(query, cases_sql, network):
    """Run the query, assert that it covers exactly the holdout set, and return it as pandas."""
    actual = query(network.spark, network.folder).toArrow()
    expected = (
        connect_duckdb(network.folder)
        .sql(cases_sql)
        .filter(HOLDOUT_FILTER)
        .to_arrow_table()
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


@parametrize_networks("larger_sample", "predictable")
def test_temperature_forecast_beats_persistence_baseline(network):
    pdf = run_backtest(models.temperature_forecast, TEMPERATURE_CASES_SQL, network)
    mae = (pdf.predicted_temperature - pdf.actual_temperature).abs().mean(skipna=False)
    assert mae <= 0.8 * (pdf.current_temperature - pdf.actual_temperature).abs().mean()


@parametrize_networks("larger_sample", "predictable")
def test_rain_nowcast_beats_climatology_baseline(network):
    pdf = run_backtest(models.rain_nowcast, RAIN_CASES_SQL, network)
    train_pdf = (
        connect_duckdb(network.folder)
        .sql(RAIN_CASES_SQL)
        .filter(f"NOT {HOLDOUT_FILTER}")
        .df()
    )
    brier_score = ((pdf.probability - pdf.wet_next) ** 2).mean(skipna=False)
    assert (
        brier_score <= 0.75 * ((train_pdf.wet_next.mean() - pdf.wet_next) ** 2).mean()
    )


def test_forecasts_fall_back_to_naive_baselines_without_training_data(awkward):
    temperatures = run_backtest(
        models.temperature_forecast, TEMPERATURE_CASES_SQL, awkward
    )
    assert (
        temperatures.predicted_temperature == temperatures.current_temperature
    ).all()
    assert np.allclose(
        run_backtest(models.rain_nowcast, RAIN_CASES_SQL, awkward).probability, 0.5
    )


@pytest.mark.parametrize(
    ("make_cases", "train", "predict"),
    [
        (
            forecast.temperature_cases,
            forecast.train_temperature_model,
            forecast.forecast_temperature,
        ),
        (forecast.rain_cases, forecast.train_rain_model, forecast.forecast_rain),
    ],
)
def test_forecast_does_not_leak_future_data(
    larger_sample, tmp_path, make_cases, train, predict
):
    end_of_hour = F.lit(str(BACKTEST_CUTOFF + timedelta(hours=1))).cast("timestamp_ntz")
    full_df, results = larger_sample.archive(), []
    for name, input_df in (
        ("whole", full_df),
        ("then", full_df.where(full_df.timestamp_utc < end_of_hour)),
    ):
        cases_df = make_cases(input_df, larger_sample.stations()).cache()
        train(cases_df, BACKTEST_CUTOFF, str(tmp_path / name))
        predictions_df = predict(cases_df, BACKTEST_CUTOFF, str(tmp_path / name))
        first_hour_df = predictions_df.where(F.col("hour_start") < end_of_hour)
        results.append(
            dict(
                first_hour_df.select("station_id", predictions_df.columns[-1]).collect()
            )
        )
    assert results[0] and results[0] == pytest.approx(results[1], abs=1e-6)


@parametrize_networks("larger_sample", "awkward")
def test_regime_clusters_are_compact_and_assign_days_to_nearest_centroid(
    spark, network
):
    actual = models.weather_regimes(spark, network.folder).toArrow()
    expected = connect_duckdb(network.folder).sql(load_statement("daily_weather_means"))
    assert_same_rows(actual.drop_columns("regime"), expected.to_arrow_table())

    means = actual.to_pandas().filter(like="_mean").to_numpy()
    labels = actual["regime"].to_numpy()
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.65 * (points**2).sum()


@parametrize_networks("larger_sample", "awkward")
def test_approx_quantiles_stay_within_rank_error_bound(spark, network):
    readings = (
        connect_duckdb(network.folder).sql(load_statement("usable_readings")).df()
    )
    groups = readings.groupby(["column_name", readings.timestamp_utc.dt.date]).reading
    rows = weather.approx_reading_quantiles(spark, network.folder).collect()
    assert len(rows) == groups.ngroups
    for column, day, count, *estimates in rows:
        values = groups.get_group((column, day)).to_numpy()
        assert count == len(values)
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_approx_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    count = 300_000
    df = spark.range(count).select(
        F.lit("2025-03-09").cast("timestamp_ntz").alias("timestamp_utc"),
        *(
            (F.col("id") * 7919 % count / count).alias(column)
            for column in READING_COLUMNS
        ),
    )
    for _, _, reading_count, *estimates in reading_quantiles(df).collect():
        assert reading_count == count
        assert estimates == pytest.approx([0.01, 0.25, 0.5, 0.75, 0.99], abs=0.001)


@parametrize_networks("larger_sample", "awkward")
def test_traffic_estimates_are_within_five_percent(spark, network):
    exact_rows = (
        connect_duckdb(network.folder)
        .sql(load_statement("exact_distinct_traffic"))
        .fetchall()
    )
    approx_rows = messages.approx_distinct_traffic(spark, network.folder).collect()
    for estimated, exact in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_clipping_is_independent_of_task_size(awkward, as_if_huge):
    columns = ["temperature", "atmospheric_pressure"]
    expected = sorted(clipped_baselines(awkward.archive(), columns).collect())
    assert max(row.rounds for row in expected) >= 3
    as_if_huge(task_rows=10)
    assert sorted(clipped_baselines(awkward.archive(), columns).collect()) == expected


@pytest.mark.parametrize("task_rows", [2, 100_000])
def test_extreme_values_are_clipped_exactly(frame, as_if_huge, task_rows):
    inliers = [
        list(map(float, range(30))),
        [1e308, -1e308] * 3,
        [1e12 + n / 1000 for n in range(30)],
    ]
    rows = [
        (station, value) for station, values in enumerate(inliers) for value in values
    ]
    archive_df = frame(
        [*rows, (0, 1e200), (0, 1e9), (0, 1e3)], "station_id int, temperature double"
    )
    as_if_huge(task_rows)
    for row in clipped_baselines(archive_df, ["temperature"]).collect():
        values = inliers[row.station_id]
        assert (row.rounds, row.removed) == ((3, 3) if row.station_id == 0 else (0, 0))
        assert row[5:] == tuple(
            f(values) for f in (statistics.mean, statistics.pstdev, min, max)
        )


def test_bias_fit_matches_sql_after_twenty_iterations_without_broadcast(
    awkward, as_if_huge
):
    as_if_huge(task_rows=70)
    bias_df = fit_temperature_bias(awkward.archive(), awkward.stations())
    assert assert_matches_sql(bias_df, "station_temperature_bias", awkward.folder)


def test_bias_fit_never_broadcasts_signals(awkward, monkeypatch):
    captured_dfs = []

    def stored_spy(df, purpose):
        captured_dfs.append(df)
        return stored(df, purpose)

    monkeypatch.setattr("skyledger.models.bias.stored", stored_spy)
    captured_dfs.append(
        fit_temperature_bias(awkward.archive(), awkward.stations(), iterations=2)
    )
    for df in captured_dfs:
        assert df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()

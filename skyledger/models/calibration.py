"""Cross-sensor calibration and anomaly detection within each station."""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import is_usable
from skyledger.operators.joins import join_lookup
from skyledger.scratch import materialize

_TEMPERATURE_COLUMNS = ("temperature", "rhtemp", "logger_temp")

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

# Below this, the thermometers are collinear and the covariance matrix cannot be inverted.
_MIN_DETERMINANT = 1e-8


def fit_pyranometer_calibration(
    archive: DataFrame, min_flux: float = 20.0, min_pairs: int = 10
) -> DataFrame:
    """Regress each station's second pyranometer on its first, using daylight readings.

    Residuals are computed in a second pass, because deriving them from sums of squares would
    cause catastrophic cancellation when the fit is good.
    """
    x = F.col("solar_flux_density_wm2")
    y = F.col("cs320_irradiance")
    pairs = archive.filter(
        is_usable("solar_flux_density_wm2")
        & is_usable("cs320_irradiance")
        & (x >= min_flux)
    ).select("payload_id", "station_id", x, y)
    coefficients = (
        pairs.groupBy("station_id")
        .agg(
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            ((F.count("*") >= min_pairs) & (F.min(x) < F.max(x))).alias(
                "is_determined"
            ),
        )
        .filter("is_determined")
    )
    residual = y - (F.col("slope") * x + F.col("intercept"))
    return (
        join_lookup(pairs, materialize(coefficients), ["station_id"])
        .groupBy("station_id", "slope", "intercept")
        .agg(
            F.count("*").alias("pairs"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .select("station_id", "pairs", "slope", "intercept", "rmse")
    )


def _fit_thermometer_models(readings: DataFrame, min_rows: int) -> DataFrame:
    """Compute per-station thermometer ``means``, ``deviations`` and pairwise ``correlations``."""
    correlations = (
        F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
        for a, b in combinations(_TEMPERATURE_COLUMNS, 2)
    )
    has_variance = reduce(
        and_, (F.min(name) < F.max(name) for name in _TEMPERATURE_COLUMNS)
    )
    ab, ac, bc = (F.col("correlations")[index] for index in range(3))
    return (
        readings.groupBy("station_id")
        .agg(
            F.array(*map(F.avg, _TEMPERATURE_COLUMNS)).alias("means"),
            F.array(*map(F.stddev_samp, _TEMPERATURE_COLUMNS)).alias("deviations"),
            F.array(*correlations).alias("correlations"),
            ((F.count("*") >= min_rows) & has_variance).alias("is_determined"),
        )
        .withColumn("determinant", 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc)
        .filter(
            F.col("is_determined") & F.col("determinant").between(_MIN_DETERMINANT, 2)
        )
    )


def anomaly_scores(archive: DataFrame, min_rows: int = 30) -> DataFrame:
    """Score each row by squared Mahalanobis distance from its station's thermometer distribution."""
    readings = archive.filter(
        reduce(and_, map(is_usable, _TEMPERATURE_COLUMNS))
    ).select("payload_id", "station_id", "timestamp_utc", *_TEMPERATURE_COLUMNS)
    standardized = {
        name: (F.col(name) - F.col("means")[index]) / F.col("deviations")[index]
        for index, name in enumerate(_TEMPERATURE_COLUMNS)
    }
    a, b, c = map(F.col, _TEMPERATURE_COLUMNS)
    ab, ac, bc = (F.col("correlations")[index] for index in range(3))

    # Orthogonalize each thermometer against the previous ones (Gram-Schmidt). The residuals are
    # uncorrelated, so the score is the sum of their squares, each divided by its variance.
    b_residual, b_variance = b - ab * a, 1 - ab * ab
    c_residual = c - ac * a - (bc - ab * ac) / b_variance * b_residual
    c_variance = F.col("determinant") / b_variance
    score = (
        a * a
        + b_residual * b_residual / b_variance
        + c_residual * c_residual / c_variance
    )
    return (
        join_lookup(
            readings,
            materialize(_fit_thermometer_models(readings, min_rows)),
            ["station_id"],
        )
        .withColumns(standardized)
        .select("payload_id", "station_id", "timestamp_utc", score.alias("score"))
        .withColumn("anomalous", F.col("score") > ANOMALY_THRESHOLD)
    )

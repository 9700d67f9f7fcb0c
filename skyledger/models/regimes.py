"""Identify weather regimes by clustering daily station averages."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import usable_reading
from skyledger.functions.times import utc_date
from skyledger.scratch import materialize

_FEATURE_SOURCE_COLUMNS = {
    f"{name}_mean": name for name in ("temperature", "humidity", "wind_speed")
}

# A poor initialization can assign entire clusters to single outlier days. A fit that leaves more
# than this fraction of the variance unexplained is retried with a different seed.
_TARGET_UNEXPLAINED_VARIANCE = 0.55
_MAX_ATTEMPTS = 5


def cluster_weather_regimes(
    archive: DataFrame, num_regimes: int = 4, seed: int = 1
) -> DataFrame:
    """Return mean temperature, humidity, wind speed and the k-means ``regime`` per station-day."""
    daily_means = materialize(
        archive.groupBy("station_id", utc_date())
        .agg(
            *(
                F.avg(usable_reading(column)).alias(name)
                for name, column in _FEATURE_SOURCE_COLUMNS.items()
            )
        )
        .dropna()
    )
    moments = (
        F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_SOURCE_COLUMNS
    )
    count, *feature_stats = daily_means.agg(F.count("*"), *moments).first()
    standardized = {
        f"_{name}": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_SOURCE_COLUMNS, feature_stats)
        if stddev and stddev < float("inf")
    }
    if not standardized:
        return daily_means.withColumn("regime", F.lit(0))
    assembler = VectorAssembler(inputCols=list(standardized), outputCol="features")
    features = assembler.transform(daily_means.withColumns(standardized))
    target_cost = _TARGET_UNEXPLAINED_VARIANCE * count * len(standardized)
    models = []
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(k=num_regimes, seed=seed + attempt, maxIter=200, tol=2e-3)
        models.append(kmeans.setPredictionCol("regime").fit(features))
        if models[-1].summary.trainingCost <= target_cost:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*daily_means.columns, "regime")

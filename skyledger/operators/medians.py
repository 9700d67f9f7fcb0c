"""Exact medians for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 256


def order_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``count``, ``least``, ``lower_middle``, ``upper_middle`` and ``greatest`` per group.

    Spark's built-in median collects a group's values in one buffer. This function instead counts
    equal values before the shuffle and ranks them within narrow log-scale buckets. Cumulative
    bucket counts (at most a few thousand per group) then locate the median. Values must be finite.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = materialize(
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("band", F.coalesce(bucket, F.lit(0)))
    )

    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("count"),
        )
    )
    rank_in_bucket = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    ranked = value_counts.withColumn("in_band", rank_in_bucket).join(
        bucket_offsets, [*keys, "band"]
    )

    twice_rank = 2 * (F.col("below") + F.col("in_band"))
    return ranked.groupBy(*keys).agg(
        F.max("count").alias("count"),
        F.min(value_col).alias("least"),
        F.min(F.when(twice_rank >= F.col("count"), F.col(value_col))).alias(
            "lower_middle"
        ),
        F.min(F.when(twice_rank > F.col("count"), F.col(value_col))).alias(
            "upper_middle"
        ),
        F.max(value_col).alias("greatest"),
    )

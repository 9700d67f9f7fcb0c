"""Validation results. Invalid rows get a ``reason`` and never raise, so no sender blocks others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def status() -> Column:
    """Return a ``status`` column: 'ok' if ``reason`` is null, otherwise 'error'."""
    return F.when(F.col("reason").isNull(), "ok").otherwise("error").alias("status")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNull())


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull())

"""Flatten stored logger records and deduplicate them across polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.variants import json_type

_RECORD_KEYS = ["station_id", "timestamp", "no"]


def flatten_records(records: DataFrame) -> DataFrame:
    """Explode to one row per record and field, with the value in the column for its JSON type."""
    value = F.col("value")
    json_text = F.col("_json")
    value_type = F.col("value_type")
    # Spark builds a new cast for every variant, so parsing a number from its JSON text is cheaper.
    # Overflowed numbers are serialized in quotes and fall back to the generic variant path.
    is_finite = F.contains(F.lit("-0123456789"), F.substring(json_text, 1, 1))
    number = F.when(is_finite, json_text.try_cast("double")).otherwise(
        value.try_cast("double")
    )
    return (
        records.select("*", F.explode("data").alias("name", "value"))
        .withColumn("_json", F.to_json(value))
        .withColumn(
            "value_type", F.when(is_finite, "number").otherwise(json_type(value))
        )
        .select(
            "response_id",
            "name",
            "station_id",
            "timestamp",
            "no",
            "value_type",
            F.when(value_type == "number", number).alias("number_value"),
            F.when(
                value_type.isin("string", "boolean"), value.try_cast("string")
            ).alias("text_value"),
        )
    )


def to_poll_schema(records: DataFrame) -> DataFrame:
    """Convert records to the :func:`merge_polls` schema, counting each as a single poll."""
    return records.select(
        *_RECORD_KEYS,
        F.lit(1).cast("long").alias("polls"),
        F.col("polled_at").alias("first_polled_at"),
        F.col("polled_at").alias("last_polled_at"),
        "response_id",
        "data",
    )


def merge_polls(polls: DataFrame) -> DataFrame:
    """Merge polls by station, timestamp string and record number, keeping the latest values."""
    latest = F.max_by(
        F.struct("response_id", "data"), F.struct("last_polled_at", "response_id")
    )
    return polls.groupBy(*_RECORD_KEYS).agg(
        F.sum("polls").alias("polls"),
        F.min("first_polled_at").alias("first_polled_at"),
        F.max("last_polled_at").alias("last_polled_at"),
        latest["response_id"].alias("response_id"),
        latest["data"].alias("data"),
    )

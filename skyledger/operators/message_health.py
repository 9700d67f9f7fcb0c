"""Health reports for the push feed: rejections, duplicates, sensor coverage and traffic."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.evaluation import lookup
from skyledger.functions.readings import is_usable
from skyledger.functions.times import (
    hour_start,
    micros_between,
    seconds_interval,
    utc_date,
)
from skyledger.operators.messages import validate_messages, unknown_key_pattern
from skyledger.operators.readings import to_long
from skyledger.operators.sequences import Ordering, with_adjacent_rows
from skyledger.operators.verdicts import filter_accepted
from skyledger.sensors import DEFAULT_DICTIONARY, READING_COLUMNS, FieldDictionary

_REJECTION_REASONS = ("bad_encoding", "malformed_pair", "bad_number")
_NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]"

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_LG_K = 14


def daily_health(
    messages: DataFrame,
    stations: DataFrame,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
) -> DataFrame:
    """Count accepted messages and rejections by reason, per station and day."""
    reason = F.col("reason")
    counts = (
        validate_messages(messages, dictionary)
        .groupBy("station_id", utc_date("received_at"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(reason.isNull()).alias("accepted"),
            *(F.count_if(reason == name).alias(name) for name in _REJECTION_REASONS),
            (F.count(reason) / F.count("*")).alias("reject_rate"),
            F.sum(F.octet_length("body")).alias("body_bytes"),
        )
    )
    registered_stations = stations.select("station_id", F.lit(True).alias("registered"))
    is_registered = F.col("registered").isNotNull().alias("registered")
    return counts.join(registered_stations, "station_id", "left").select(
        "station_id", "utc_date", is_registered, *counts.columns[2:]
    )


def find_unknown_keys(
    messages: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Find keys that ingestion drops from accepted messages and suggest the likely intended key."""
    pattern = F.lit(f",({unknown_key_pattern(dictionary)})=")
    keys = F.regexp_extract_all(F.concat(F.lit(","), "text"), pattern)
    # Sort in reverse so that the first key takes precedence when several share a normalized form.
    normalized_to_key = {
        re.sub(_NON_ALPHANUMERIC_PATTERN, "", key).lower(): key
        for key in sorted(dictionary, reverse=True)
    }
    normalized_key = F.lower(
        F.regexp_replace("unknown_key", _NON_ALPHANUMERIC_PATTERN, "")
    )
    return (
        filter_accepted(validate_messages(messages, dictionary))
        .select(
            "station_id",
            "received_at",
            F.explode(F.array_distinct(keys)).alias("unknown_key"),
        )
        .groupBy("unknown_key")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("station_id").alias("stations"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("likely_key", lookup(normalized_to_key, normalized_key, "string"))
    )


def find_resent_messages(messages: DataFrame, within_s: int = 60) -> DataFrame:
    """Find messages whose station sent the same body at most ``within_s`` seconds earlier.

    Bodies are compared by SHA-256 digest, so only 32 bytes per body are shuffled.
    """
    digests = messages.select(
        "payload_id",
        "station_id",
        "received_at",
        F.unhex(F.sha2("body", 256)).alias("digest"),
    )
    ordering = Ordering.by_arrival(
        messages, "received_at", "payload_id", within=["digest"]
    )
    previous_received_at = F.col("previous.received_at")
    received_at = F.col("received_at")
    return (
        with_adjacent_rows(digests, ordering, "payload_id", "received_at")
        .filter(received_at - previous_received_at <= seconds_interval(within_s))
        .select(
            "payload_id",
            "station_id",
            "received_at",
            F.col("previous.payload_id").alias("previous_payload_id"),
            micros_between(previous_received_at, received_at).alias("delay_us"),
        )
    )


def sensor_inventory(observations: DataFrame) -> DataFrame:
    """List the readings each station sends, with first and last seen times and row coverage."""
    # Add a dummy reading to every row so that the same pass also counts each station's rows.
    dummy_col = "_any"
    with_dummy = observations.withColumn(dummy_col, F.lit(0.0))
    station_row_count = F.max("sent").over(Window.partitionBy("station_id"))
    return (
        to_long(
            with_dummy, ["station_id", "timestamp_utc"], [*READING_COLUMNS, dummy_col]
        )
        .groupBy("station_id", "column_name")
        .agg(
            F.count("*").alias("sent"),
            F.count_if(is_usable("reading")).alias("usable"),
            F.min("timestamp_utc").alias("first_seen"),
            F.max("timestamp_utc").alias("last_seen"),
        )
        .withColumn("sent_share", F.col("sent") / station_row_count)
        .filter(F.col("column_name") != dummy_col)
    )


def hourly_traffic_sketches(messages: DataFrame) -> DataFrame:
    """Compute hourly message counts and mergeable HyperLogLog sketches of stations and bodies."""
    # Sketches skip empty byte strings, so bodies are hashed first.
    return messages.groupBy(hour_start("received_at")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg("station_id", _SKETCH_LG_K).alias("stations"),
        F.hll_sketch_agg(F.xxhash64("body"), _SKETCH_LG_K).alias("bodies"),
    )


def traffic_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches to estimate distinct stations and bodies per hour, day and total."""
    first_hour = F.min("hour_start")
    is_hour = F.col("hour").isNotNull()
    is_day = F.col("utc_date").isNotNull()
    return (
        sketches.select("*", utc_date("hour_start"), F.col("hour_start").alias("hour"))
        .rollup("utc_date", "hour")
        .agg(
            F.to_date(first_hour).cast("timestamp_ntz").alias("first_midnight"),
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias(
                "distinct_stations"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("bodies")).alias("distinct_bodies"),
        )
        .select(
            F.when(is_hour, "hour").when(is_day, "day").otherwise("all").alias("level"),
            F.coalesce("hour", "first_midnight").alias("period_start"),
            "messages",
            "distinct_stations",
            "distinct_bodies",
        )
    )

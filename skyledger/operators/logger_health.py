"""Health reports for the poll feed: schema changes, missed records and clock offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import period_start, seconds_between, utc_date
from skyledger.operators.medians import order_statistics
from skyledger.operators.polled import with_utc_time
from skyledger.operators.responses import accepted_polls, validate_responses
from skyledger.operators.sequences import (
    Ordering,
    collapse_runs,
    with_row_number,
    with_adjacent_rows,
)
from skyledger.scratch import materialize

_REJECTION_REASONS = ("no_reply", "bad_json", "no_record", "missing_key")


def _poll_order(responses: DataFrame) -> Ordering:
    return Ordering.by_arrival(responses, "polled_at", "response_id")


def daily_health(responses: DataFrame) -> DataFrame:
    """Count polls, failures by reason and distinct records per station and day."""
    reason = F.col("reason")
    record = F.when(reason.isNull(), F.struct("timestamp", "no")).alias("record")
    return (
        validate_responses(responses)
        .select(
            "response_id",
            "station_id",
            utc_date("polled_at"),
            "http_status",
            reason,
            record,
        )
        .distinct()
        .groupBy("station_id", "utc_date")
        .agg(
            F.count("*").alias("polls"),
            F.count_if(reason.isNull()).alias("accepted"),
            *(F.count_if(reason == name).alias(name) for name in _REJECTION_REASONS),
            F.count_if(F.col("http_status") != 200).alias("http_errors"),
            F.count_distinct("record").alias("records"),
        )
    )


def schema_history(responses: DataFrame) -> DataFrame:
    """Return one schema version per run of a logger's consecutive polls with the same fields."""
    ordering = _poll_order(responses)
    polls = accepted_polls(responses, F.to_json("names").alias("layout"))
    runs = collapse_runs(polls, ordering, "layout").select(
        "station_id",
        "layout",
        "length",
        "first.*",
        F.col("last.polled_at").alias("last_polled_at"),
    )
    field_names = F.from_json("layout", "array<string>")
    return with_row_number(materialize(runs), ordering, "version").select(
        "station_id",
        F.col("version").cast("int"),
        F.col("polled_at").alias("first_polled_at"),
        "last_polled_at",
        F.col("length").alias("responses"),
        F.size(field_names).alias("field_count"),
        F.array_join(field_names, ",").alias("field_names"),
    )


def find_sequence_faults(responses: DataFrame) -> DataFrame:
    """Find polls whose record number repeats, resets or skips relative to the previous poll."""
    record_no = F.col("no")
    previous_no = F.col("previous.no")
    fault = (
        F.when(record_no == previous_no, "repeat")
        .when(record_no < previous_no, "reset")
        .when(record_no - 1 > previous_no, "skip")
    )
    missed_count = F.when(
        record_no > previous_no, F.try_subtract(record_no - 1, previous_no)
    ).otherwise(0)
    return (
        with_adjacent_rows(
            accepted_polls(responses, "no"), _poll_order(responses), "no"
        )
        .select(
            "response_id",
            "station_id",
            "polled_at",
            previous_no.alias("previous_no"),
            "no",
            fault.alias("fault"),
            missed_count.alias("missed_records"),
        )
        .filter(F.col("fault").isNotNull())
    )


def clock_offsets(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize how many seconds the logger's clock is ahead of the poller's, per station-day."""
    offset = seconds_between(period_start("polled_at", 1), F.col("timestamp_utc"))
    offsets = with_utc_time(accepted_polls(responses, "timestamp"), stations).select(
        "station_id", utc_date("polled_at"), offset.alias("offset_s")
    )
    return order_statistics(offsets, ["station_id", "utc_date"], "offset_s").select(
        "station_id",
        "utc_date",
        F.col("count").alias("responses"),
        F.col("least").alias("offset_min_s"),
        ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias("offset_median_s"),
        F.col("greatest").alias("offset_max_s"),
    )

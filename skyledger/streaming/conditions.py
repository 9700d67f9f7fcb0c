"""Streaming jobs for weather conditions: hourly summaries and each sensor's latest value."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.conditions import (
    SUMMARIZED_READINGS,
    add_hourly_summaries,
    hourly_summaries,
    keep_latest_readings,
    latest_readings,
)
from skyledger.operators.messages import with_readings
from skyledger.sensors import DEFAULT_DICTIONARY, FieldDictionary
from skyledger.sources.table import Load, Table
from skyledger.streaming.runner import MERGE_INTERVAL_S, start_stream


def hourly_summary_stream(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    interval_s: float | None = MERGE_INTERVAL_S,
) -> StreamingQuery:
    """Maintain message counts, mean temperature, maximum gust and rainfall per station and hour."""

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        Table(batch_df.sparkSession, target).merge(
            hourly_summaries(batch_df), add_hourly_summaries, write_id
        )

    readings = with_readings(messages, dictionary, SUMMARIZED_READINGS).drop(
        "body", "text"
    )
    return start_stream(readings, process_batch, checkpoint, interval_s)


def start_current_conditions(archive: DataFrame, target: str) -> None:
    """Seed the current conditions table, once, with the archive's latest usable values."""
    table = Table(archive.sparkSession, target, day_column=None)
    table.merge(
        latest_readings(archive, is_live=False), keep_latest_readings, Load("archive")
    )


def current_conditions_stream(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    interval_s: float | None = MERGE_INTERVAL_S,
) -> StreamingQuery:
    """Maintain the latest usable value per station and sensor.

    Late messages never overwrite a newer value, and missing or unusable readings never clear one.
    """

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        table = Table(batch_df.sparkSession, target, day_column=None)
        table.merge(
            latest_readings(batch_df, is_live=True), keep_latest_readings, write_id
        )

    readings = with_readings(messages, dictionary).drop("body", "text")
    return start_stream(readings, process_batch, checkpoint, interval_s)

"""Streaming jobs that poll data loggers and maintain tables from their responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.times import dated
from skyledger.jobs.loggers import RECORD_COLUMNS, REJECTED_COLUMNS, poll_loggers
from skyledger.operators.records import to_poll_schema, merge_polls
from skyledger.operators.responses import (
    validate_responses,
    to_record_rows,
    response_outcomes,
)
from skyledger.operators.verdicts import status
from skyledger.sources.table import Load, Table, rebalance_by_day
from skyledger.sources.web import HttpClient
from skyledger.streaming.runner import (
    DEFAULT_INTERVAL_S,
    MERGE_INTERVAL_S,
    read_sink,
    start_sink,
    start_stream,
)


def poll_stream(
    stations: DataFrame,
    address: str,
    logger_table: str,
    landing: str,
    client: HttpClient,
    checkpoint: str,
    interval_s: float | None = DEFAULT_INTERVAL_S,
    records: int = 1,
) -> StreamingQuery:
    """Poll each station's logger for its latest records every interval and land the responses."""
    ticks = stations.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )

    def process_batch(_batch_df: DataFrame, _write_id: Load) -> None:
        poll_loggers(stations, address, logger_table, landing, client, records)

    return start_stream(ticks, process_batch, checkpoint, interval_s)


def _deduplicate_responses(responses: DataFrame, forget_after_s: int) -> DataFrame:
    """Deduplicate by ``response_id`` using Spark's state store.

    The watermark is on processing time, so no response is dropped as late data.
    """
    if not forget_after_s:
        return responses.dropDuplicates(["response_id"])
    return (
        responses.withColumn("_arrived_at", F.current_timestamp())
        .withWatermark("_arrived_at", f"{forget_after_s} seconds")
        .dropDuplicatesWithinWatermark(["response_id"])
        .drop("_arrived_at")
    )


def _classify_responses(responses: DataFrame) -> DataFrame:
    return dated(response_outcomes(responses).select("*", status()), "polled_at")


def record_stream(
    responses: DataFrame,
    target: str,
    checkpoint: str,
    interval_s: float | None = DEFAULT_INTERVAL_S,
    forget_after_s: int = 0,
) -> StreamingQuery:
    """Write each incoming response exactly once, as either a record or a quarantined row.

    Both go to ``target``; read them with :func:`read_records`. Deduplication state is kept
    indefinitely unless ``forget_after_s`` sets the maximum delay between a response and its last
    duplicate.
    """
    outcomes = _classify_responses(_deduplicate_responses(responses, forget_after_s))
    return start_sink(outcomes, target, checkpoint, interval_s)


def read_records(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """Return the records and quarantined responses written by :func:`record_stream`."""
    outcomes = read_sink(spark, target, schemas.RESPONSES_SCHEMA, _classify_responses)
    return (
        outcomes.filter("status = 'ok'").select(*RECORD_COLUMNS, "utc_date"),
        outcomes.filter("status = 'error'").select(*REJECTED_COLUMNS, "utc_date"),
    )


def record_upsert_stream(
    responses: DataFrame,
    target: str,
    checkpoint: str,
    interval_s: float | None = MERGE_INTERVAL_S,
    forget_after_s: int = 0,
) -> StreamingQuery:
    """Upsert logger records, keeping the values from each record's latest poll and a poll count.

    The table is merge-on-read: a batch appends per-record deltas without reading stored rows.
    :func:`read_distinct_records` merges the deltas and :func:`fold_records` compacts them.
    Responses are deduplicated as in :func:`record_stream`.
    """

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        table = Table(batch_df.sparkSession, target)
        if table.has(write_id):
            # Spark only commits a retried batch's deduplication state if the batch is consumed.
            batch_df.count()
        deltas = dated(merge_polls(to_poll_schema(batch_df)), "first_polled_at")
        table.append(rebalance_by_day(deltas), write_id)

    records = to_record_rows(
        validate_responses(_deduplicate_responses(responses, forget_after_s))
    )
    return start_stream(records, process_batch, checkpoint, interval_s)


def read_distinct_records(
    spark: SparkSession, target: str, data: Column | None = None
) -> DataFrame:
    """Return one row per record from the table written by :func:`record_upsert_stream`.

    To read only some values, pass a projection as ``data``, such as ``F.col("data")["RH"]``. It
    replaces the ``data`` column before the merge, so unused values are not sorted or shuffled.
    """
    deltas = Table(spark, target).read()
    return merge_polls(deltas if data is None else deltas.withColumn("data", data))


def fold_records(spark: SparkSession, target: str, days: Sequence[str]) -> None:
    """Compact the given date partitions of the record-upsert-stream table to one row per record."""
    table = Table(spark, target)
    table.rewrite(dated(merge_polls(table.read(days)), "first_polled_at"), days)

"""Streaming jobs for network health: station outages and push/poll reconciliation."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import HOUR_S, dated, seconds_interval
from skyledger.operators import liveness
from skyledger.scratch import cached
from skyledger.sources.table import (
    LAST_DAY,
    Load,
    Table,
    collect_distinct_dates,
    rebalance_by_day,
)
from skyledger.streaming.revision import revision
from skyledger.streaming.runner import MERGE_INTERVAL_S, start_stream

_PUSH_COLUMNS = ["station_id", "payload_id", "received_at"]


def outage_stream(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    max_silence_s: int = 2 * HOUR_S,
    interval_s: float | None = MERGE_INTERVAL_S,
) -> StreamingQuery:
    """Track each station's gaps longer than ``max_silence_s``; see :func:`read_outages`.

    Any message counts as a heartbeat, and the latest one across the network serves as the current
    time. Each row holds an activity span and the gap after it, which is all that a late message
    can change. Rows are partitioned by recovery date, with open rows under the ``LAST_DAY``
    sentinel. Only the batch's stations are recomputed, and only changed partitions are overwritten.
    """
    back_date = F.coalesce(F.to_date("back_at"), F.to_date(F.lit(LAST_DAY)))

    def merge_spans(spans: DataFrame) -> DataFrame:
        return liveness.merge_activity_spans(spans, max_silence_s).withColumn(
            "back_date", back_date
        )

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        table = Table(batch_df.sparkSession, target, "back_date")
        if table.has(write_id):
            return
        with cached(liveness.activity_spans(batch_df, max_silence_s)) as new_spans:
            since = min(collect_distinct_dates(new_spans, "start"), default=LAST_DAY)
            with revision(table, new_spans, "station_id", since, merge_spans) as (
                rows,
                changed_days,
            ):
                table.rewrite(rows, changed_days, write_id)

    heartbeats = messages.select("station_id", "received_at")
    return start_stream(heartbeats, process_batch, checkpoint, interval_s)


def read_outages(spark: SparkSession, target: str) -> DataFrame:
    """Return past and ongoing outages from the table written by :func:`outage_stream`."""
    return liveness.find_outages(Table(spark, target).read())


def _get_match_time_ranges(events: DataFrame) -> list[Row]:
    """Return the earliest and latest matchable timestamps, as strings, per half day of a batch."""
    event_time = F.coalesce("polled_at", "received_at")
    tolerance = seconds_interval(liveness.MATCH_TOLERANCE_S)
    time_range = F.struct(
        (F.min(event_time) - tolerance).cast("string"),
        (F.max(event_time) + tolerance).cast("string"),
    )
    half_day_ranges = events.groupBy("utc_date", F.hour(event_time) < 12).agg(
        time_range.alias("span")
    )
    return [row.span for row in half_day_ranges.collect()]


def _read_time_ranges(
    table: Table, time_column: str, ranges: list[Row], like: DataFrame
) -> DataFrame:
    """Read the rows within ``ranges``. Each file covers a short period, so most are skipped."""
    range_bounds = (
        [F.lit(bound).cast("timestamp_ntz") for bound in time_range]
        for time_range in ranges
    )
    in_range = reduce(
        or_,
        (F.col(time_column).between(*bounds) for bounds in range_bounds),
        F.lit(False),
    )
    return table.read(
        {bound.split()[0] for time_range in ranges for bound in time_range}, like
    ).filter(in_range)


def _match_arrivals(
    events: DataFrame, polls_table: Table, pushes_table: Table, write_id: Load
) -> None:
    """Match new pushes to the polls just after them, and new polls to stored pushes."""
    ranges = _get_match_time_ranges(events)
    new_polls = events.filter(F.isnotnull("polled_at"))
    new_pushes = events.filter(F.isnull("polled_at")).select(*_PUSH_COLUMNS, "utc_date")

    stored_polls = liveness.candidate_polls_for_pushes(
        new_pushes, _read_time_ranges(polls_table, "polled_at", ranges, new_polls)
    )
    stored_pushes = _read_time_ranges(pushes_table, "received_at", ranges, new_pushes)
    with (
        cached(new_polls.unionByName(stored_polls)) as candidate_polls,
        cached(
            new_pushes.unionByName(
                liveness.candidate_pushes_for_polls(new_polls, stored_pushes)
            )
        ) as candidate_pushes,
    ):
        polls_table.append(
            rebalance_by_day(
                liveness.with_latest_push(candidate_polls, candidate_pushes)
            ),
            write_id,
        )
    pushes_table.append(new_pushes, write_id)


def push_poll_stream(
    messages: DataFrame,
    responses: DataFrame,
    target: str,
    checkpoint: str,
    interval_s: float | None = MERGE_INTERVAL_S,
) -> StreamingQuery:
    """As-of join each poll to the station's latest push in the preceding minute, if any.

    Either side may arrive first, with unbounded delay. A poll is written immediately, matched or
    not. If another push in its window arrives later, a correction is appended for
    :func:`read_matched_polls` to resolve; nothing is overwritten. Push IDs and timestamps are
    stored under the checkpoint directory for matching against future polls.
    """
    poll_answered = F.col("http_status").eqNullSafe(200).alias("poll_answered")
    polls = responses.select("response_id", "station_id", "polled_at", poll_answered)
    pushes = messages.select(*_PUSH_COLUMNS)
    combined = polls.unionByName(pushes, allowMissingColumns=True)
    events = dated(combined, F.coalesce("polled_at", "received_at"))

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        polls_table = Table(batch_df.sparkSession, target)
        pushes_table = Table(batch_df.sparkSession, f"{checkpoint}/pushes")
        with cached(batch_df):
            _match_arrivals(batch_df, polls_table, pushes_table, write_id)

    return start_stream(events, process_batch, checkpoint, interval_s)


def read_matched_polls(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per poll from the table written by :func:`push_poll_stream`."""
    return liveness.latest_match_per_poll(Table(spark, target).read())

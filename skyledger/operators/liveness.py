"""Station liveness: detect outages and reconcile polls with pushed messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import period_start, seconds_interval, seconds_between
from skyledger.operators.joins import asof_join, prepare_for_skew_join
from skyledger.operators.sequences import sessionize

# A push matches a poll if it arrived at most this many seconds before the poll.
MATCH_TOLERANCE_S = 60

_PUSH_COLUMNS = ["received_at", "payload_id"]


def activity_spans(messages: DataFrame, max_silence_s: int) -> DataFrame:
    """Pre-aggregate messages into (``start``, ``end``) spans per station that contain no outage."""
    return (
        messages.groupBy(
            "station_id", period_start("received_at", max_silence_s).alias("period")
        )
        .agg(F.min("received_at").alias("start"), F.max("received_at").alias("end"))
        .drop("period")
    )


def merge_activity_spans(spans: DataFrame, max_silence_s: int) -> DataFrame:
    """Merge spans into sessions of continuous activity.

    ``back_at`` is the start of the next session, or null for a station's last session. The gap
    after a session counts as an outage once it extends past ``overdue_at``.
    """
    back_at = F.lead("start").over(Window.partitionBy("station_id").orderBy("start"))
    return (
        sessionize(spans, ["station_id"], max_silence_s)
        .groupBy("station_id", "session")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("session")
        .withColumns(
            {
                "back_at": back_at,
                "overdue_at": F.col("end") + seconds_interval(max_silence_s),
            }
        )
    )


def find_outages(sessions: DataFrame) -> DataFrame:
    """Find past and ongoing outages, measuring open gaps up to the network's latest message."""
    silent_until = F.coalesce("back_at", sessions.agg(F.max("end")).scalar())
    return (
        sessions.withColumn("silent_until", silent_until)
        .filter(F.col("silent_until") > F.col("overdue_at"))
        .select(
            "station_id",
            F.col("end").alias("last_heard"),
            "back_at",
            F.isnull("back_at").alias("ongoing"),
            seconds_between(F.col("end"), F.col("silent_until")).alias("silent_s"),
        )
    )


def _beside(
    left: DataFrame,
    left_time_col: str,
    right: DataFrame,
    right_time_col: str,
    shift_s: int,
) -> DataFrame:
    minutes = F.array("minute", F.col("minute") + seconds_interval(shift_s))
    join_keys = right.withColumn(
        "minute", period_start(right_time_col, MATCH_TOLERANCE_S)
    ).select("station_id", F.explode(minutes).alias("minute"))
    bucketed = left.withColumn("minute", period_start(left_time_col, MATCH_TOLERANCE_S))
    return bucketed.join(
        prepare_for_skew_join(join_keys.distinct()), join_keys.columns, "left_semi"
    ).drop("minute")


def candidate_pushes_for_polls(polls: DataFrame, pushes: DataFrame) -> DataFrame:
    """Return pushes in the same minute as a poll of the same station, or the minute before."""
    return _beside(pushes, "received_at", polls, "polled_at", -MATCH_TOLERANCE_S)


def candidate_polls_for_pushes(pushes: DataFrame, polls: DataFrame) -> DataFrame:
    """Return polls in the same minute as a push from the same station, or the minute after."""
    return _beside(polls, "polled_at", pushes, "received_at", MATCH_TOLERANCE_S)


def latest_match_per_poll(polls: DataFrame) -> DataFrame:
    """Deduplicate polls, keeping the latest matched push for each."""
    poll_columns = [name for name in polls.columns if name not in _PUSH_COLUMNS]
    latest = polls.groupBy(*poll_columns).agg(
        F.max(F.struct(*_PUSH_COLUMNS)).alias("push")
    )
    return latest.select(*poll_columns, "push.*").select(polls.columns)


def with_latest_push(polls: DataFrame, pushes: DataFrame) -> DataFrame:
    """Return one row per poll, with the later of its current push and latest match in ``pushes``.

    A push is identified by ``received_at`` and ``payload_id``, both null for an unmatched poll.
    """
    matched = asof_join(
        polls,
        pushes.select("station_id", *_PUSH_COLUMNS),
        ["station_id"],
        left_time=F.col("polled_at"),
        right_time="received_at",
        tolerance_s=MATCH_TOLERANCE_S,
        prefer=F.col("payload_id"),
    )
    latest_push = F.greatest(F.struct(*_PUSH_COLUMNS), "match")
    updated = matched.withColumns({name: latest_push[name] for name in _PUSH_COLUMNS})
    return latest_match_per_poll(updated.select(polls.columns))

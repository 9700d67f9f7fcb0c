"""Streaming jobs for severe weather alerts: heavy rain and lightning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import dated, seconds_interval
from skyledger.operators import lightning
from skyledger.operators.messages import with_readings
from skyledger.operators.rain import ALERT_WINDOW_S, rain_alerts, filter_rain_rows
from skyledger.scratch import cached
from skyledger.sensors import DEFAULT_DICTIONARY, FieldDictionary
from skyledger.sources.table import (
    LAST_DAY,
    Load,
    Table,
    collect_distinct_dates,
    rebalance_by_day,
)
from skyledger.streaming.revision import revision
from skyledger.streaming.runner import MERGE_INTERVAL_S, start_stream


def _next_day(day: str) -> str:
    return (date.fromisoformat(day) + timedelta(days=1)).isoformat()


def rain_alert_stream(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    threshold_mm: float = 2.0,
    interval_s: float | None = MERGE_INTERVAL_S,
) -> StreamingQuery:
    """Maintain one alert per station and sliding hour with at least ``threshold_mm`` of rain.

    An alert appears as soon as its window reaches the threshold and is updated in place. Rain
    readings are stored under the checkpoint directory to deduplicate resends across batches.
    """
    event_time = F.col("timestamp_utc")

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        readings_table = Table(batch_df.sparkSession, f"{checkpoint}/wet_readings")
        with cached(batch_df):
            readings_table.append(rebalance_by_day(batch_df), write_id)
            changed_days = collect_distinct_dates(
                batch_df, event_time - seconds_interval(ALERT_WINDOW_S), event_time
            )
        # A day's last windows extend into the next day.
        readings = readings_table.read([*changed_days, *map(_next_day, changed_days)])
        alerts = rain_alerts(readings, threshold_mm).transform(dated, "window_start")
        is_changed = F.col("utc_date").cast("string").isin(changed_days)
        Table(batch_df.sparkSession, target).rewrite(
            alerts.filter(is_changed), load=write_id
        )

    rain_readings = filter_rain_rows(
        with_readings(messages, dictionary, ["precipitation"])
    )
    return start_stream(dated(rain_readings), process_batch, checkpoint, interval_s)


def lightning_stream(
    messages: DataFrame,
    stations: DataFrame,
    target: str,
    checkpoint: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    interval_s: float | None = MERGE_INTERVAL_S,
) -> StreamingQuery:
    """Maintain lightning episodes per forecast area, sessionized with a 30-minute gap.

    A late report can merge two episodes, which requires recounting their stations, so per-station
    partial aggregates are stored under the checkpoint directory. Both tables are partitioned by
    episode end date, and only partitions with a changed episode are overwritten. The partials are
    written last so that a retried batch starts from the same state.
    """

    def merge_partials(partials: DataFrame) -> DataFrame:
        return dated(lightning.merge_partials(partials), "end")

    def process_batch(batch_df: DataFrame, write_id: Load) -> None:
        partials_table = Table(batch_df.sparkSession, f"{checkpoint}/episode_shares")
        episodes_table = Table(batch_df.sparkSession, target)
        if partials_table.has(write_id):
            return
        with cached(
            lightning.aggregate_station_partials(batch_df, stations)
        ) as new_partials:
            since = min(
                collect_distinct_dates(
                    new_partials,
                    F.col("start") - seconds_interval(lightning.EPISODE_GAP_S),
                ),
                default=LAST_DAY,
            )
            with revision(
                partials_table, new_partials, "site_id", since, merge_partials
            ) as (rows, changed_days):
                episodes_table.rewrite(
                    dated(lightning.summarize_episodes(rows), "episode_end"),
                    changed_days,
                    write_id,
                )
                partials_table.rewrite(rows, changed_days, write_id)

    reports = with_readings(messages, dictionary, ["strikes", "dist"]).drop(
        "body", "text"
    )
    return start_stream(reports, process_batch, checkpoint, interval_s)

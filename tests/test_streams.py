"""Tests for streaming jobs with late-arriving data, crashes and restarts."""

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import seconds_between
from skyledger.sources.feeds import read_feed_stream
from skyledger.sources.filesystem import FileSystem
from skyledger.sources.table import Table
from skyledger.streaming.alerts import lightning_stream
from skyledger.streaming.harvest import harvest_stream
from skyledger.streaming.loggers import (
    fold_records,
    read_distinct_records,
    read_records,
    record_stream,
    record_upsert_stream,
)
from skyledger.streaming.monitoring import (
    outage_stream,
    push_poll_stream,
    read_matched_polls,
    read_outages,
)
from tests.networks import START, timestamp_at

SECONDS_PER_HOUR = 3600
NUM_DELIVERIES = 4


class Crash(Exception):
    """Simulates a crash of the whole Spark application."""


def assign_delivery(feed_df):
    """Return each row's daily delivery index, with about 10% of rows arriving one delivery late."""
    time_column = next(
        name for name, dtype in feed_df.dtypes if dtype == "timestamp_ntz"
    )
    midnight = F.lit(START.date()).cast("timestamp_ntz")
    day = F.floor(
        seconds_between(midnight, F.col(time_column)) / (24 * SECONDS_PER_HOUR)
    )
    return F.least(day + (F.rand(5) < 0.1).cast("int"), F.lit(NUM_DELIVERIES - 1))


def drop_last_checkpoint_commit(checkpoint):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def replay_with_crashes(job, feeds, folder, monkeypatch):
    """Replay the feeds day by day, crashing and restarting the job after every table commit."""
    original_commit = FileSystem.create_text

    def commit_then_crash(*args):
        original_commit(*args)
        raise Crash

    monkeypatch.setattr(FileSystem, "create_text", commit_then_crash)
    tagged_feeds = [
        feed_df.withColumn("delivery", assign_delivery(feed_df)).cache()
        for feed_df in feeds
    ]
    for delivery in range(NUM_DELIVERIES):
        input_streams = []
        for index, feed_df in enumerate(tagged_feeds):
            batch_df = feed_df.filter(F.col("delivery") == delivery).drop("delivery")
            path = f"{folder}/{index}"
            batch_df.write.mode("append").parquet(path)
            input_streams.append(
                read_feed_stream(feed_df.sparkSession, path, batch_df.schema.toDDL())
            )
        while True:
            try:
                job(
                    *input_streams, checkpoint=f"{folder}/checkpoint", interval_s=None
                ).awaitTermination()
                break
            except StreamingQueryException as error:
                assert "Crash" in str(error)


class StreamHarness:
    """Writes messages (from station 1 by default) and runs a job until it has processed them."""

    def __init__(self, spark, frame, folder):
        self.frame = frame
        self.path = str(folder / "inbox")
        self.sent = 0
        self.target = str(folder / "target")
        self.checkpoint = str(folder / "checkpoint")
        self.quarantine = str(folder / "quarantine")
        (folder / "inbox").mkdir()
        self.stream = read_feed_stream(spark, self.path, schemas.MESSAGES_SCHEMA)

    def send(self, *offsets_s, body=b"RH=1", station=1):
        rows = [
            (self.sent + n, station, timestamp_at(offset_s), body)
            for n, offset_s in enumerate(offsets_s)
        ]
        self.sent += len(rows)
        self.frame(rows, schemas.MESSAGES_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)

    def table(self):
        return Table(self.stream.sparkSession, self.target)

    def run(self, job, *args):
        job(
            self.stream, *args, checkpoint=self.checkpoint, interval_s=None
        ).awaitTermination()


@pytest.fixture
def inbox(spark, frame, tmp_path):
    return StreamHarness(spark, frame, tmp_path)


def test_late_messages_split_and_remove_outages(spark, inbox):
    def run_and_collect_outages():
        inbox.run(outage_stream, inbox.target)
        outages_df = read_outages(spark, inbox.target).filter("station_id = 1")
        return sorted(outages_df.select("last_heard", "back_at", "silent_s").collect())

    inbox.send(0, 6 * SECONDS_PER_HOUR)
    assert run_and_collect_outages() == [
        (timestamp_at(0), timestamp_at(6 * SECONDS_PER_HOUR), 6 * SECONDS_PER_HOUR)
    ]
    inbox.send(3 * SECONDS_PER_HOUR)
    assert run_and_collect_outages() == [
        (timestamp_at(0), timestamp_at(3 * SECONDS_PER_HOUR), 3 * SECONDS_PER_HOUR),
        (
            timestamp_at(3 * SECONDS_PER_HOUR),
            timestamp_at(6 * SECONDS_PER_HOUR),
            3 * SECONDS_PER_HOUR,
        ),
    ]
    inbox.send(2 * SECONDS_PER_HOUR, 4 * SECONDS_PER_HOUR)
    inbox.send(99 * SECONDS_PER_HOUR, station=2)
    assert run_and_collect_outages() == [
        (timestamp_at(6 * SECONDS_PER_HOUR), None, 93 * SECONDS_PER_HOUR)
    ]


def test_late_report_merges_episodes_across_midnight_without_rewriting_old_partitions(
    frame, inbox
):
    stations_df = frame([(1, 7), (2, 7)], "station_id bigint, site_id bigint")
    midnight = 3 * SECONDS_PER_HOUR
    inbox.send(
        -72 * SECONDS_PER_HOUR, midnight - 1800, midnight + 1800, body=b"Strikes=2"
    )
    inbox.run(lightning_stream, stations_df, inbox.target)
    old_day = inbox.table().days()[0]
    old_files = inbox.table().read([old_day]).inputFiles()
    assert inbox.table().read().count() == 3

    inbox.send(midnight, body=b"Strikes=1,Dist_km=4", station=2)
    inbox.run(lightning_stream, stations_df, inbox.target)
    assert inbox.table().read([old_day]).inputFiles() == old_files
    assert inbox.table().read(inbox.table().days()[1:]).drop("utc_date").collect() == [
        (
            7,
            timestamp_at(midnight - 1800),
            timestamp_at(midnight + 1800),
            3,
            2,
            5.0,
            4.0,
        )
    ]


def list_files_by_day(table):
    return {day: set(table.read([day]).inputFiles()) for day in table.days()}


@pytest.mark.parametrize("job", [outage_stream, lightning_stream])
def test_late_message_does_not_rewrite_later_partitions(frame, inbox, job):
    extra_args = [frame([(1, 7)], "station_id bigint, site_id bigint")] * (
        job is lightning_stream
    )
    inbox.send(
        *range(0, 96 * SECONDS_PER_HOUR, 24 * SECONDS_PER_HOUR), body=b"Strikes=1"
    )
    inbox.run(job, *extra_args, inbox.target)
    before = list_files_by_day(inbox.table())
    inbox.send(60, body=b"Strikes=1")
    inbox.run(job, *extra_args, inbox.target)
    after = list_files_by_day(inbox.table())
    assert [after[day] != before[day] for day in after] == [True, False, False, False]


@pytest.fixture
def polls(spark, frame, tmp_path):
    """Return a response stream and a function that sends one synthetic record at given offsets."""
    folder = tmp_path / "responses"
    folder.mkdir()

    def send(*offsets_s):
        body = '{"head":{"fields":[]},"data":[{"time":"t","no":1,"vals":[]}]}'
        df = frame(
            [
                (offset_s, 1, timestamp_at(offset_s), 200, body)
                for offset_s in offsets_s
            ],
            schemas.RESPONSES_SCHEMA,
        )
        df.coalesce(1).write.mode("append").parquet(str(folder))

    return read_feed_stream(spark, str(folder), schemas.RESPONSES_SCHEMA), send


def test_late_poll_is_appended_and_batch_replay_is_idempotent(spark, inbox, polls):
    inbox.stream, send = polls
    send(0, SECONDS_PER_HOUR)
    inbox.run(record_upsert_stream, inbox.target)
    files_before = set(inbox.table().read().inputFiles())
    drop_last_checkpoint_commit(inbox.checkpoint)
    send(0, 60)
    inbox.run(record_upsert_stream, inbox.target)
    assert files_before < set(inbox.table().read().inputFiles())
    fold_records(spark, inbox.target, inbox.table().days())
    for records_df in (
        read_distinct_records(spark, inbox.target),
        inbox.table().read(),
    ):
        assert records_df.select("polls", "response_id").collect() == [
            (3, SECONDS_PER_HOUR)
        ]


def test_deduplication_with_arrival_time_ttl_keeps_late_responses(spark, inbox, polls):
    inbox.stream, send = polls
    for offsets_s in ([500 * SECONDS_PER_HOUR], [0, 500 * SECONDS_PER_HOUR]):
        send(*offsets_s)
        inbox.run(partial(record_stream, forget_after_s=SECONDS_PER_HOUR), inbox.target)
    records_df, _ = read_records(spark, inbox.target)
    assert sorted(row.response_id for row in records_df.collect()) == [
        0,
        500 * SECONDS_PER_HOUR,
    ]


def test_late_push_appends_row_only_for_matching_poll(spark, inbox, polls):
    response_stream, send = polls
    send(0, SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR)
    inbox.run(push_poll_stream, response_stream, inbox.target)
    files_before = set(inbox.table().read().inputFiles())
    inbox.send(SECONDS_PER_HOUR - 5)
    inbox.run(push_poll_stream, response_stream, inbox.target)
    assert (
        files_before < set(inbox.table().read().inputFiles())
        and inbox.table().read().count() == 4
    )
    matches_df = read_matched_polls(spark, inbox.target).select(
        "response_id", "payload_id"
    )
    assert dict(matches_df.collect()) == {
        0: None,
        SECONDS_PER_HOUR: 0,
        2 * SECONDS_PER_HOUR: None,
    }


def test_pending_page_is_written_once(spark, frame, inbox):
    inbox.stream = read_feed_stream(spark, inbox.path, schemas.PAGES_SCHEMA)
    open_pending_table = partial(Table, spark, f"{inbox.checkpoint}/waiting_pages")
    file_sets = []
    for run_ids in ([1], [1, 2]):
        pages = [(run_id, 0, 1, START, "http://a/", 200, "") for run_id in run_ids]
        frame(pages, schemas.PAGES_SCHEMA).write.mode("append").parquet(inbox.path)
        inbox.run(
            harvest_stream, lambda: frame([], schemas.REPLIES_SCHEMA), inbox.target
        )
        file_sets.append(set(open_pending_table().read().inputFiles()))
    assert file_sets[0] < file_sets[1] and open_pending_table().read().count() == 2

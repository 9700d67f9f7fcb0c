"""Tests for the output tables and idempotency of the batch jobs."""

import hashlib
import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.jobs import archive, harvest, ingest, loggers
from skyledger.operators.messages import ingest_status, to_observations
from skyledger.operators.quality import maintenance_report
from skyledger.operators.readings import to_long
from skyledger.operators.responses import most_recent_records, response_status
from skyledger.operators.rollups import daily_statistics
from skyledger.plans.images import download_results, harvest_run_report
from skyledger.sources.feeds import read_feed
from skyledger.sources.files import read_files, write_files
from skyledger.sources.landing import read_landing
from skyledger.sources.table import Load, Table
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def other(tmp_path):
    return str(tmp_path / "other")


def assert_dataframes_equal(actual, expected):
    assert_same_rows(actual.select(expected.columns).toArrow(), expected.toArrow())


def get_rejected_messages(messages):
    reasons = ingest_status(messages).select("payload_id", "reason").dropna()
    return messages.join(reasons, "payload_id")


def test_every_message_is_stored_or_quarantined_once(spark, awkward, target, other):
    messages = awkward.messages()
    in_first_load = F.col("station_id") < 3
    for load_name, predicate in (
        ("first", in_first_load),
        ("second", ~in_first_load),
        ("first", in_first_load),
    ):
        ingest.ingest_messages(
            messages.filter(predicate), target, other, load=Load(load_name)
        )
    assert_dataframes_equal(Table(spark, target).read(), to_observations(messages))
    assert_dataframes_equal(Table(spark, other).read(), get_rejected_messages(messages))


def test_replace_days_overwrites_only_given_partitions(spark, awkward, target):
    messages = awkward.messages()
    is_replaced_day = F.to_date("received_at") == "2025-03-09"
    is_corrected = is_replaced_day & (F.col("station_id") == 1)
    ingest.land_messages(messages, target)
    ingest.land_messages(
        messages.filter(is_corrected), target, replace_days=["2025-03-09"]
    )
    assert_dataframes_equal(
        spark.read.parquet(target), messages.filter(~is_replaced_day | is_corrected)
    )


def test_landing_appends_late_messages_and_skips_duplicates(spark, awkward, target):
    messages = awkward.messages()
    is_late = F.col("payload_id") == messages.first().payload_id
    for batch_df in (messages.filter(~is_late), messages.filter(is_late), messages):
        ingest.land_messages(batch_df, target)
    assert_dataframes_equal(spark.read.parquet(target), messages)


def test_message_files_are_landed_once_including_empty_files(spark, tmp_path, target):
    (tmp_path / "drop/7").mkdir(parents=True)
    for name, body in (("1.txt", b"RH=1\xff"), ("2.txt", b"")):
        (tmp_path / "drop/7" / name).write_bytes(body)
        os.utime(tmp_path / "drop/7" / name, (86400.5, 86400.5))
    for _ in range(2):
        ingest.land_message_files(spark, str(tmp_path / "drop"), target)
    received_at = datetime(1970, 1, 2, microsecond=500_000)
    assert sorted(read_feed(spark, target, schemas.MESSAGES_SCHEMA).collect()) == [
        (1, 7, received_at, b"RH=1\xff"),
        (2, 7, received_at, b""),
    ]


def test_interrupted_or_repeated_replay_creates_no_duplicates(
    spark, awkward, target, other
):
    messages = awkward.messages()
    ingest.ingest_checked(
        messages, target, other, ["timestamp_utc", "humidity", "remark"]
    )
    assert set(Table(spark, target).read().columns) == {
        *("payload_id", "station_id", "timestamp_utc", "humidity", "remark", "utc_date")
    }
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_, **__: 1 / 0)
        ingest.replay_quarantine(spark, target, other)
    for _ in range(2):
        ingest.replay_quarantine(spark, target, other)
    assert_dataframes_equal(Table(spark, target).read(), to_observations(messages))
    assert_dataframes_equal(Table(spark, other).read(), get_rejected_messages(messages))


def test_every_response_is_stored_or_quarantined_once(spark, awkward, target, other):
    responses = awkward.responses()
    for _ in range(2):
        loggers.store_records(responses, target, other)
    status_df = response_status(responses).select("response_id", "reason")
    assert_dataframes_equal(
        Table(spark, target).read(), status_df.filter("reason IS NULL").drop("reason")
    )
    rejected_df = status_df.dropna().join(responses.distinct(), "response_id")
    assert_dataframes_equal(Table(spark, other).read(), rejected_df)


def test_import_report_lists_every_response_file(spark, tmp_path, target, other):
    # Synthetic files: one valid multi-line response and several deliberately invalid files.
    valid_body = b'{"head":{"fields":[{"name":"RH"}]},\r\n"data":[{"time":"t","no":4,"vals":[1,2]}]}\n'
    files = {
        "7/a/b/c/d/1.json": (valid_body, None),
        "7/2.json": (b"", "bad_json"),
        "8/3.json": (valid_body.replace(b"RH", b"\xff"), "bad_json"),
        "_notes.json": (valid_body, "bad_path"),
    }
    for path, (content, _) in files.items():
        (tmp_path / "drop" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / path).write_bytes(content)
    for attempt in range(2):
        loggers.import_response_files(
            spark, str(tmp_path / "drop"), target, f"{other}/{attempt}"
        )
    report = spark.read.parquet(f"{other}/1").collect()
    assert {row.path: (row.file_bytes, row.reason) for row in report} == {
        path: (len(content), reason) for path, (content, reason) in files.items()
    }
    records = (
        Table(spark, target)
        .read()
        .select("response_id", "station_id", F.to_json("data"))
    )
    assert records.collect() == [(1, 7, '{"RH":1}')]


def save_response(path, value, day=0):
    """Write a synthetic single-value response file with an mtime `day` days after the epoch."""
    record = f'{{"time":"t","no":1,"vals":[{value}]}}'
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(f'{{"head":{{"fields":[{{"name":"v"}}]}},"data":[{record}]}}')
    os.utime(path, (day * 86_400, day * 86_400))


def test_import_with_few_duplicates_shuffles_values_once(
    spark, tmp_path, target, stages
):
    num_files, value_bytes = 100, 10_000
    for first_id in (0, num_files - 1):
        input_dir = tmp_path / f"drop-{first_id}"
        for response_id in range(first_id, first_id + num_files):
            random_hex = hashlib.shake_128(str(response_id).encode()).hexdigest(
                value_bytes // 2
            )
            save_response(input_dir / f"7/{response_id}.json", f'"{random_hex}"')
        save_response(
            input_dir / f"7/copy/{response_id}.json", f'"{random_hex}"', day=1
        )
        stages()
        loggers.import_response_files(
            spark, str(input_dir), target, f"{input_dir}-report"
        )
        assert (
            sum(stage.shuffleWriteBytes() for stage in stages())
            < 1.3 * num_files * value_bytes
        )
    stored_rows = Table(spark, target).read().select("response_id").collect()
    assert sorted(stored_rows) == [
        (response_id,) for response_id in range(2 * num_files - 1)
    ]


def test_import_keeps_one_valid_file_per_new_id(spark, tmp_path, target, other):
    # The unquoted value "oops" makes its file invalid JSON.
    first_batch = {
        "7/1.json": 1,
        "7/a/1.json": 1,
        "8/1.json": 1,
        "7/2.json": "oops",
        "7/a/2.json": 2,
    }
    second_batch = {
        "7/1.json": 9,
        "7/3.json": "oops",
        "7/4.json": 4,
        "7/5.json": "",
        "no-id.json": 6,
    }
    for batch_no, batch in enumerate(({}, first_batch, second_batch, {})):
        input_dir = tmp_path / f"drop-{batch_no}"
        input_dir.mkdir()
        for day, (path, value) in enumerate(batch.items(), start=10 * batch_no):
            save_response(input_dir / path, value, day)
        loggers.import_response_files(
            spark, str(input_dir), target, f"{other}/{batch_no}"
        )
        assert spark.read.parquet(f"{other}/{batch_no}").count() == len(batch)
    stored_rows = (
        Table(spark, target).read().select("response_id", F.to_json("data")).collect()
    )
    assert sorted(stored_rows) == [
        (1, '{"v":1}'),
        (2, '{"v":2}'),
        (4, '{"v":4}'),
        (5, "{}"),
    ]


def test_daily_statistics_are_unaffected_by_retries_and_batching(
    spark, awkward, target
):
    messages = awkward.messages()
    for predicate in ("station_id < 2", "station_id >= 2", "station_id < 2"):
        archive.start_daily_statistics(awkward.archive(), target)
        archive.update_daily_statistics(
            messages.filter(predicate), target, Load(predicate)
        )
    stored_df = Table(spark, target).read()
    actual_df = stored_df.select(
        "station_id", "utc_date", *stored_df.columns[1:-1]
    ).drop("value_sum")
    assert_matches_sql(actual_df, "daily_rollup_merge", awkward.folder)


def test_clean_archive_removes_exactly_the_flagged_values(
    spark, awkward, target, other
):
    original_df = awkward.archive()
    flagged_df = archive.clean_archive(
        original_df, awkward.sensor_fields(), target, other
    )
    cleaned_df = spark.read.parquet(target)
    assert cleaned_df.count() == original_df.count()
    retained_df = to_long(cleaned_df, ["payload_id"])
    assert_dataframes_equal(
        retained_df.union(flagged_df.select(retained_df.columns)),
        to_long(original_df, ["payload_id"]),
    )


def test_dewpoint_backfill_preserves_values_and_never_overwrites(awkward, target):
    assert_dataframes_equal(
        archive.backfill_dewpoint(awkward.archive(), target), awkward.archive()
    )
    with pytest.raises(AnalysisException):
        archive.backfill_dewpoint(awkward.archive(), target)


def test_downstream_jobs_can_read_date_partitioned_output(
    spark, sample, tmp_path, target, other
):
    ingest.land_messages(sample.messages(), f"{tmp_path}/landing")
    ingest.ingest_messages(read_landing(spark, f"{tmp_path}/landing"), target, other)
    stored_df = Table(spark, target).read()
    parsed_df = to_observations(sample.messages())
    for build_report in (daily_statistics, maintenance_report):
        assert_dataframes_equal(build_report(stored_df), build_report(parsed_df))
    assert_dataframes_equal(
        archive.backfill_dewpoint(stored_df, f"{tmp_path}/copy"), parsed_df
    )
    assert_dataframes_equal(
        read_feed(spark, f"{tmp_path}/copy", schemas.ARCHIVE_SCHEMA),
        parsed_df.drop("dewpoint_temp"),
    )


def test_harvest_store_and_reports_are_idempotent(spark, awkward, target, other):
    row_counts = []
    for _ in range(2):
        harvest.adopt_images(awkward.stored_images(), target)
        harvest.harvest_images(awkward.pages(), awkward.replies(), target, other)
        row_counts.append(Table(spark, target).read().count())
    assert row_counts[0] == row_counts[1]

    failed_df = download_results(spark, awkward.folder).filter("outcome <> 'saved'")
    skipped_df = harvest_run_report(spark, awkward.folder).filter(
        "verdict LIKE '%failed'"
    )
    assert_dataframes_equal(
        Table(spark, f"{other}/failed_downloads").read(),
        failed_df.select("url", "status"),
    )
    assert_dataframes_equal(
        Table(spark, f"{other}/skipped_runs").read(), skipped_df.select("run_id")
    )


def test_image_history_deduplicates_by_content_hash(spark, awkward, target, other):
    for _ in range(2):
        harvest.keep_image_history(awkward.pages(), awkward.replies(), target, other)
    versions = Table(spark, target).read()
    contents = Table(spark, other).read()
    assert_dataframes_equal(contents, versions.select("content_sha256").distinct())
    for row in contents.collect():
        assert hashlib.sha256(row.content).hexdigest() == row.content_sha256


def test_write_files_rejects_existing_directory_and_path_traversal(frame, tmp_path):
    traversal_df = frame([("../outside", b"x")], "path string, content binary")
    with pytest.raises(FileExistsError):
        write_files(traversal_df, str(tmp_path))
    with pytest.raises(Exception, match="leads out"):
        write_files(traversal_df, str(tmp_path / "new"))
    assert not (tmp_path / "outside").exists()


def test_path_without_scheme_uses_default_file_system(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "viewfs://loose-files/")
    session.conf.set("fs.viewfs.mounttable.loose-files.link./shared", tmp_path.as_uri())
    write_files(
        session.sql("SELECT 'a/b' AS path, X'00' AS content"), "/shared/new folder"
    )
    assert (tmp_path / "new folder/a/b").read_bytes() == b"\0"
    files_df = read_files(session, "/shared/new folder").select("path", "content")
    assert files_df.collect() == [("a/b", b"\0")]


def test_latest_records_are_read_from_history(spark, awkward, target):
    loggers.store_record_history(awkward.responses(), target)
    expected = most_recent_records(awkward.responses(), n=3).drop("value_count")
    assert_dataframes_equal(loggers.newest_records(spark, target, n=3), expected)

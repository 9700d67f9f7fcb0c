"""Tests for loading a relational database, using one embedded in the Spark process."""

import pytest

from skyledger import schemas
from skyledger.jobs.archive import offload_database
from skyledger.jobs.ingest import load_database
from skyledger.sources import database as module
from skyledger.sources.database import Database, embedded_database, read_observations
from skyledger.sources.table import Table
from tests.networks import START


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def load(frame, database, tmp_path):
    def load_messages(ids, body=b"RH=1"):
        messages = frame(
            [(n, 1, START, body) for n in ids], schemas.MESSAGES_SCHEMA
        ).coalesce(1)
        load_database(messages, database, str(tmp_path))

    return load_messages


def read_payload_ids(spark, database):
    return sorted(
        row.payload_id for row in read_observations(spark, database).collect()
    )


def test_repeated_and_overlapping_loads_create_no_duplicates(spark, database, load):
    for ids in ([1, 3], [1, 3], [0, 1, 2, 3, 4]):
        load(ids)
    assert read_payload_ids(spark, database) == [0, 1, 2, 3, 4]


def test_load_recovers_when_rows_are_already_committed(
    spark, database, load, monkeypatch
):
    load([1])
    stale_snapshots = [read_observations(spark, database).limit(0)]
    monkeypatch.setattr(
        module,
        "read_observations",
        lambda *args: (
            stale_snapshots.pop() if stale_snapshots else read_observations(*args)
        ),
    )
    load([1, 2])
    assert not stale_snapshots
    assert read_payload_ids(spark, database) == [1, 2]


def test_non_finite_values_are_recorded_in_separate_column(spark, database, load):
    load([1], b"RH=-inf,VP_mbar=0,BattV=-7999")
    row = read_observations(spark, database).first()
    assert (row.timestamp_utc, row.humidity, row.vp, row.batt_v) == (
        START,
        None,
        0.0,
        -7999.0,
    )
    assert row.non_finite == "humidity=-Infinity,dewpoint_temp=NaN"


def test_load_quarantines_only_messages_that_need_missing_columns(
    spark, frame, database, load, tmp_path
):
    columns = "payload_id bigint, station_id bigint, timestamp_utc timestamp_ntz, humidity double"
    frame([], f"{columns}, non_finite string, remark int").write.jdbc(
        database.url, database.table, properties=dict(database.properties)
    )
    load([1], b"RH=1")
    load([2], b"RH=1,WS_ms=3")
    assert read_payload_ids(spark, database) == [1]
    quarantined_df = (
        Table(spark, str(tmp_path)).read().select("payload_id", "missing_columns")
    )
    assert quarantined_df.collect() == [(2, "wind_speed")]


def test_offload_copies_only_new_rows(spark, database, load, tmp_path):
    target = str(tmp_path / "archive")
    for ids in ([-9, -8], [], [-2, 5]):
        load(ids)
        offload_database(spark, database, target)
    offloaded_df = (
        Table(spark, target).read().select("payload_id", "timestamp_utc", "utc_date")
    )
    assert sorted(offloaded_df.collect()) == [
        (n, START, START.date()) for n in (-9, -8, -2, 5)
    ]


def test_load_rejects_table_without_key_columns(frame, database, load):
    frame([], "humidity double").write.jdbc(
        database.url, database.table, properties=dict(database.properties)
    )
    with pytest.raises(ValueError, match="payload_id, station_id"):
        load([1])


def test_config_is_read_from_environment_and_repr_hides_password():
    # Dummy credentials.
    credentials = {"PGUSER": "observer", "PGPASSWORD": "made-up-password"}
    database = Database.from_environment(
        {"PGHOST": "db.example", "PGDATABASE": "wx", **credentials}
    )
    assert database.url == "jdbc:postgresql://db.example:5432/wx"
    assert database.properties["password"] == "made-up-password"
    assert "made-up-password" not in repr(database)

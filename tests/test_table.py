"""Tests for atomic, idempotent table writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.sources.filesystem import FileSystem
from skyledger.sources.table import Load, Table

SCHEMA = "id bigint, utc_date date"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(frame):
    """Return a factory that builds a DataFrame from IDs, dating each row March (id // 10), 2025."""
    return lambda *row_ids: frame(
        [(n, date(2025, 3, n // 10)) for n in row_ids], SCHEMA
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_missing_table_raises_unless_schema_is_provided(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(like=rows(10)).collect() == []


def test_append_is_idempotent_per_write_id(table, rows):
    for write_id in (
        Load("a", 0),
        Load("a", 1),
        Load("a", 0),
        Load("b", 0),
        Load("a", 1),
    ):
        table.append(rows(10), write_id)
    assert ids(table.read()) == [10, 10, 10]


def test_replace_overwrites_only_affected_partitions_and_deletes_no_files(table, rows):
    table.append(rows(10, 20, 30))
    snapshot_df = table.read()
    original_paths = set(Path(table.path).rglob("*"))
    table.replace(rows(21), days=["2025-03-03"])
    assert ids(table.read()) == [10, 21]
    assert ids(snapshot_df) == [10, 20, 30]
    assert original_paths < set(Path(table.path).rglob("*"))
    unused_names = [Path(path).name for path in table.unused_paths()]
    assert unused_names == [
        "0000000000.json",
        "utc_date=2025-03-02",
        "utc_date=2025-03-03",
    ]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(10))
    failing_df = (
        rows(11, 12).repartition(2).filter(F.assert_true(F.col("id") == 11).isNull())
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, load=Load("a"))
    assert ids(table.read()) == [10]
    assert not table.has(Load("a"))


def test_unused_paths_lists_top_level_directory_of_unreferenced_write(table, rows):
    for batch_df in (rows(), rows(10), rows(11)):
        table.replace(batch_df)
    unused_dirs = [
        Path(path) for path in table.unused_paths() if "_commits" not in path
    ]
    assert [path.parent for path in unused_dirs] == [Path(table.path)] * 2
    assert not any(
        path.name in file for path in unused_dirs for file in table.read().inputFiles()
    )


def test_merge_reads_only_affected_partitions(table, rows):
    table.append(rows(10, 20))
    scanned_ids = []

    def merge_fn(existing_df, updates_df):
        scanned_ids.extend(ids(existing_df))
        return existing_df.union(updates_df)

    table.merge(rows(21, 30), merge_fn)
    assert scanned_ids == [20]
    assert ids(table.read()) == [10, 20, 21, 30]


def test_replace_preserves_concurrent_append(spark, table, rows):
    table.append(rows(10))
    Table(spark, table.path).append(rows(11))
    table.replace(rows(12))
    assert ids(table.read()) == [11, 12]


def test_concurrent_replace_of_same_version_raises_conflict(spark, table, rows):
    table.append(rows(10))
    Table(spark, table.path).replace(rows(11))
    with pytest.raises(RuntimeError, match="Another job"):
        table.replace(rows(12))
    assert ids(Table(spark, table.path).read()) == [11]


def test_append_new_skips_existing_keys(table, rows):
    table.append_new(rows(10, 20), ["id"])
    table.append_new(rows(20, 21), ["id"])
    assert ids(table.read()) == [10, 20, 21]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows(10))
    table.append(rows(11).withColumn("note", F.lit("new")))
    assert dict(table.read().select("id", "note").collect()) == {10: None, 11: "new"}
    with pytest.raises(TypeError):
        table.append(rows(12).withColumn("note", F.lit(1)))


def test_compaction_preserves_rows_and_reduces_file_count(table, rows):
    for row_id in (10, 11, 12, 20):
        table.append(rows(row_id))
    table.compact()
    assert ids(table.read()) == [10, 11, 12, 20]
    assert len(table.read().inputFiles()) == 2


def test_partitioning_persists_when_table_is_reopened(spark, table, rows):
    Table(spark, table.path, day_column=None).append(rows(10, 20))
    Table(spark, table.path).replace(rows(30))
    assert ids(Table(spark, table.path).read()) == [30]


def test_appends_racing_for_same_commit_version_both_succeed(
    spark, table, rows, monkeypatch
):
    barrier = Barrier(2, timeout=120)
    original_create_text = FileSystem.create_text

    def create_text_with_barrier(fs, path, text):
        if path.endswith("0000000000.json"):
            barrier.wait()
        original_create_text(fs, path, text)

    monkeypatch.setattr(FileSystem, "create_text", create_text_with_barrier)
    with ThreadPoolExecutor(2) as pool:
        list(
            pool.map(
                lambda row_id: Table(spark, table.path).append(rows(row_id)), (10, 11)
            )
        )
    assert ids(Table(spark, table.path).read()) == [10, 11]


def test_open_avoids_listing_commits_even_with_stale_version_hint(
    spark, table, rows, monkeypatch
):
    table.append(rows(10), Load("a", 0))
    commits_dir = Path(table.path, "_commits")
    first_commit = (commits_dir / "0000000000.json").read_text()
    for version in range(1, 300):
        (commits_dir / f"{version:010d}.json").write_text(
            first_commit.replace(": 0", f": {version}")
        )
    monkeypatch.delattr(FileSystem, "_glob")
    assert Table(spark, table.path).last_load("a") == 299


def test_compaction_respects_target_file_size_and_skips_full_files(table, rows):
    for row_id in (10, 11, 12, 13):
        table.append(rows(row_id).coalesce(1))
    max_file_bytes = max(
        file.stat().st_size for file in Path(table.path).rglob("*.parquet")
    )
    assert table.compact(file_bytes=max_file_bytes + 1) == {}
    assert table.compact(file_bytes=4 * max_file_bytes) == {"2025-03-01": 3}
    assert table.compact(file_bytes=4 * max_file_bytes) == {}
    assert ids(table.read()) == [10, 11, 12, 13]


def test_compaction_write_stage_uses_no_execution_memory(table, rows, stages):
    for offset in range(2):
        table.append(rows(*range(10 + offset, 90, 10)))
    stages()
    assert list(table.compact().values()) == [1] * 8
    (write_stage,) = (stage for stage in stages() if stage.outputRecords())
    assert (write_stage.outputRecords(), write_stage.peakExecutionMemory()) == (16, 0)
    assert ids(table.read()) == sorted([*range(10, 90, 10), *range(11, 90, 10)])

"""Parquet tables with atomic, idempotent appends and upserts.

A plain append duplicates rows when a job is retried, and a plain overwrite loses data when it is
interrupted. Here, each write goes to a new directory, and a small commit file then lists the
directories that make up the table::

    <path>/write=<id>/utc_date=2025-03-02/part-*.parquet
    <path>/_commits/0000000007.json

Writes are therefore atomic, only the affected date partitions are rewritten, and no data is ever
deleted. Only one job at a time may rewrite a table. On HDFS and mounted file systems, any number
of jobs can append concurrently with it; object stores support only a single writer.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from skyledger.functions.evaluation import lookup
from skyledger.scratch import cached, eager_shuffle_cleanup, concurrent_output_writers
from skyledger.sources.filesystem import FileSystem

# Sentinel that sorts after every real date.
LAST_DAY = "9999-12-31"

TARGET_FILE_BYTES = 256 * 2**20

_UNPARTITIONED_KEY = "all"

# Large enough that dates in the same write rarely hash to the same shuffle partition.
_DAY_PARTITIONS = 512


class Load(NamedTuple):
    """Idempotency key that lets a table skip retried writes. Numbers must increase per writer."""

    writer: str
    number: int = 0


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


@dataclass
class _Commit:
    day_column: str | None
    number: int = -1
    columns: list[dict] = field(default_factory=list)
    folders_by_day: dict[str, list[str]] = field(default_factory=dict)
    last_loads: dict[str, int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return _commit_path(self.number)

    @property
    def schema(self) -> StructType:
        return StructType([StructField.fromJson(column) for column in self.columns])

    def covers(self, load: Load | None) -> bool:
        return (
            load is not None
            and self.last_loads.get(load.writer, -math.inf) >= load.number
        )

    def folders(self, days: Iterable[str]) -> set[str]:
        return {folder for day in days for folder in self.folders_by_day.get(day, [])}

    def advance(
        self,
        schema: StructType,
        removed: set[str],
        added: dict[str, str],
        load: Load | None,
    ) -> None:
        """Advance to the next commit in place, merging in new columns (null for existing rows)."""
        if not removed <= self.folders(self.folders_by_day):
            raise RuntimeError("Another job has rewritten the same days meanwhile")
        existing_types = {column.name: column.dataType for column in self.schema}
        for column in schema.toNullable():
            if column.name not in existing_types:
                self.columns.append(
                    StructField(column.name, column.dataType).jsonValue()
                )
            elif existing_types[column.name] != column.dataType:
                raise TypeError(
                    f"{column.name} is {existing_types[column.name]}, not {column.dataType}"
                )
        for day, folder in added.items():
            self.folders_by_day.setdefault(day, []).append(folder)
        active_folders = {
            day: sorted(self.folders([day]) - removed) for day in self.folders_by_day
        }
        self.folders_by_day = {
            day: folders for day, folders in active_folders.items() if folders
        }
        if load:
            self.last_loads[load.writer] = load.number
        self.number += 1


def collect_distinct_dates(df: DataFrame, *time_columns: Column | str) -> list[str]:
    """Return the distinct dates in ``time_columns`` as sorted ISO strings."""
    dates_df = (
        df.select(F.explode(F.array(*map(F.to_date, time_columns))).alias("day"))
        .dropna()
        .distinct()
    )
    return sorted(
        row.day for row in dates_df.select(F.col("day").cast("string")).collect()
    )


def rebalance_by_day(df: DataFrame, day_column: str | None = "utc_date") -> DataFrame:
    """Rebalance rows by date, so that each task does not write a file for every date.

    Spark then splits skewed partitions and coalesces small ones.
    """
    return df.hint("rebalance", *((_DAY_PARTITIONS, day_column) if day_column else ()))


class Table:
    """Parquet table at ``path``. A new table is partitioned by ``day_column``, unless it is None.

    Reads use the snapshot from when this instance was created or last wrote to the table, so a
    job that reads and then rewrites the table sees one consistent version.
    """

    def __init__(
        self, spark: SparkSession, path: str, day_column: str | None = "utc_date"
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._seen = self._last_commit() or _Commit(day_column)
        self.day_column = self._seen.day_column

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._seen.number >= 0

    def has(self, load: Load | None) -> bool:
        """Return whether the write identified by ``load`` has already been committed."""
        return self._seen.covers(load)

    def last_load(self, writer: str) -> int | None:
        """Return the number of the last write committed by ``writer``, or None."""
        return self._seen.last_loads.get(writer)

    def days(self, since: str = "") -> list[str]:
        """Return the sorted partition dates on or after ``since``."""
        return sorted(day for day in self._seen.folders_by_day if day >= since)

    def read(
        self, days: Iterable[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot, optionally limited to ``days``. Later writes do not affect the result.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``.
        """
        if not self.exists() and like is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = self._seen.schema if self.exists() else like.schema
        folders = self._seen.folders(self.days() if days is None else days)
        if not folders:
            empty_columns = F.inline(F.lit(None).cast(ArrayType(schema)))
            return self.spark.range(0).select(empty_columns).limit(0)
        return self._read_folders(folders)

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append ``df`` without modifying existing rows."""
        if not self.has(load):
            self._commit(df.schema, set(), self._write(df), load)

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], load: Load | None = None
    ) -> None:
        """Append rows whose key is not already in their date partition. Evaluates ``df`` twice."""
        if not self.has(load):
            self.append(self.unseen(df, key_columns), load)

    def unseen(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in their date partition."""
        return df.join(
            self._beside(df).select(*key_columns), list(key_columns), "left_anti"
        )

    def replace(
        self, df: DataFrame, days: Iterable[str] = (), load: Load | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, plus ``days`` even if that empties them."""
        if not self.has(load):
            added = self._write(df)
            self._commit(df.schema, self._seen.folders([*added, *days]), added, load)

    def rewrite(
        self, df: DataFrame, days: Iterable[str] = (), load: Load | None = None
    ) -> None:
        """Rebalance, then :meth:`replace`. Use for shuffled data that is not clustered by date."""
        self.replace(rebalance_by_day(df, self.day_column), days, load)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Upsert by overwriting the affected partitions with ``merge_fn(existing, updates_df)``."""
        if self.has(load):
            return
        if self.day_column:
            with cached(updates_df):
                self.rewrite(merge_fn(self._beside(updates_df), updates_df), load=load)
        else:
            self.replace(merge_fn(self._beside(updates_df), updates_df), load=load)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> dict[str, int]:
        """Compact small files to about ``file_bytes``; return the drop in file count per date.

        Each output file is written by its own task, which streams the rows without buffering them.
        """
        folder_sizes = {}
        target_counts = {}
        original_counts = {}
        for day in self.days():
            small_files = self._small_files(day, file_bytes)
            num_files = sum(map(len, small_files.values()))
            total_bytes = sum(map(sum, small_files.values()))
            if num_files > math.ceil(total_bytes / file_bytes):
                folder_sizes, target_counts[day], original_counts[day] = (
                    folder_sizes | small_files,
                    math.ceil(total_bytes / file_bytes),
                    num_files,
                )
        if not folder_sizes:
            return {}
        day = (
            F.col(self.day_column).cast("string")
            if self.day_column
            else F.lit(_UNPARTITIONED_KEY)
        )
        offset = lookup(
            dict(zip(target_counts, accumulate(target_counts.values(), initial=0))),
            day,
            "int",
        )
        file_id = offset + F.pmod(
            F.xxhash64(F.input_file_name()), lookup(target_counts, day, "int")
        )
        with concurrent_output_writers(self.spark), eager_shuffle_cleanup(self.spark):
            df = self._read_folders(folder_sizes).withColumn(
                "_file", file_id.cast("int")
            )
            added = self._write(
                df.repartitionById(sum(target_counts.values()), "_file").drop("_file")
            )
        self._commit(self._seen.schema, set(folder_sizes), added, None)
        return {
            day: original_counts[day] - len(self._sizes(folder))
            for day, folder in added.items()
        }

    def unused_paths(self) -> list[str]:
        """List unreferenced directories and old commits, safe to delete when no job is running."""
        active_folders = self._seen.folders(self.days())
        active_write_dirs = {folder.split("/")[0] for folder in active_folders}
        folders = set(self._files.names(self.path, "write=")) - active_write_dirs
        folders |= {
            folder
            for write_dir in active_write_dirs
            for folder in self._folders_of(write_dir).values()
        }
        commits = {
            f"_commits/{name}" for name in self._files.names(f"{self.path}/_commits")
        }
        unused = (folders - active_folders) | (commits - {self._seen.name})
        return [f"{self.path}/{path}" for path in sorted(unused)]

    def _beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the date partitions present in ``df``."""
        if self.day_column and self.days():
            return self.read(collect_distinct_dates(df, self.day_column))
        return self.read(like=df)

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self.day_column:
            return {_UNPARTITIONED_KEY: write_dir}
        prefix = f"{self.day_column}="
        names = self._files.names(f"{self.path}/{write_dir}", prefix)
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        schema = self._seen.schema
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path).drop(
            "write"
        )

    def _sizes(self, folder: str) -> list[int]:
        return self._files.sizes(f"{self.path}/{folder}", "part-")

    def _small_files(self, day: str, file_bytes: int) -> dict[str, list[int]]:
        """Return the file sizes of each directory to compact for ``day``.

        Directories whose files average at least half of ``file_bytes`` are skipped, unless the
        whole partition fits in one file.
        """
        folder_sizes = {
            folder: self._sizes(folder) for folder in self._seen.folders([day])
        }
        if sum(map(sum, folder_sizes.values())) <= file_bytes:
            return folder_sizes
        return {
            name: sizes
            for name, sizes in folder_sizes.items()
            if 2 * sum(sizes) < len(sizes) * file_bytes
        }

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{write_dir}", partitionBy=self.day_column)
        return self._folders_of(write_dir)

    def _commit(
        self,
        schema: StructType,
        removed: set[str],
        added: dict[str, str],
        load: Load | None,
    ) -> None:
        """Commit with optimistic concurrency: on conflict, retry on top of the latest commit."""
        while not (commit := self._last_commit() or _Commit(self.day_column)).covers(
            load
        ):
            commit.advance(schema, removed, added, load)
            with suppress(FileExistsError):
                self._files.create_text(
                    f"{self.path}/{commit.name}", json.dumps(asdict(commit))
                )
                break
        with suppress(Py4JJavaError):
            self._files.write_text(f"{self.path}/_recent_commit", str(commit.number))
        self._seen = commit

    def _last_commit(self) -> _Commit | None:
        latest_path = self._newest_by_hint() or self._files.last_file(
            f"{self.path}/_commits", ".json"
        )
        return (
            _Commit(**json.loads(self._files.read_text(latest_path)))
            if latest_path
            else None
        )

    def _newest_by_hint(self) -> str | None:
        """Find the latest commit by exponential search from the hint, to avoid a full listing."""
        try:
            version, step = int(self._files.read_text(f"{self.path}/_recent_commit")), 1
        except (Py4JJavaError, ValueError):
            return None
        while step:
            if self._files.exists(f"{self.path}/{_commit_path(version + step)}"):
                version, step = version + step, 2 * step
            else:
                step //= 2
        latest_path = f"{self.path}/{_commit_path(version)}"
        return latest_path if self._files.exists(latest_path) else None

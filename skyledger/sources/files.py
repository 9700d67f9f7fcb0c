"""Read and write directories that store one message, response or image per file.

Spark's built-in file sources skip empty files and build the full listing on the driver. This
module lists and reads files on the executors, using Arrow file systems: local or mounted paths,
``hdfs://``, ``s3://`` and ``gs://``. Paths without a scheme are resolved the same way as in Spark.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.filesystem import FileSystem

# Directories up to this depth are listed in parallel; deeper ones recursively with their parent.
_PARALLEL_DEPTH = 3

# A task emits a record batch as soon as it has buffered this many bytes.
_BATCH_BYTES = 16 * 2**20

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "is_file": pa.bool_(), "modified_at": pa.timestamp("us")}
)
_LISTING_DDL = "path string, is_file boolean, modified_at timestamp_ntz"

_RESPONSE_PATH_PATTERN = (
    r"(?s)\A(-?\d++)/(?:.*/)?(?:(\d{4}-\d\d-\d\dT\d{6}(?:\.\d++)?)_)?(-?\d++)\.\w++\z"
)

Batches = Iterator[pa.RecordBatch]


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return filesystem, root.rstrip("/") + "/"


def _expand_directories(batches: Batches, folder: str, recursive: bool) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(_LISTING_SCHEMA)
        for entry in batch.select(["path", "is_file"]).to_pylist():
            if entry["is_file"]:
                continue
            file_infos = filesystem.get_file_info(
                fs.FileSelector(root + entry["path"], recursive=recursive)
            )
            columns = {
                "path": [info.path.removeprefix(root) for info in file_infos],
                "is_file": [info.is_file for info in file_infos],
                "modified_at": [info.mtime for info in file_infos],
            }
            yield pa.record_batch(columns, _LISTING_SCHEMA)


def _read_contents(batches: Batches, folder: str) -> Batches:
    filesystem, root = _resolve_filesystem(folder)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(root + path, compression=None) as stream:
            return stream.readall()

    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            contents.append(read_bytes(path))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                batch_slice = batch[end - len(contents) : end]
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_files(
    spark: SparkSession, folder: str, num_partitions: int | None = None
) -> DataFrame:
    """Read all files under ``folder`` as relative ``path``, ``modified_at`` and ``content``.

    Empty files are included. Every action lists the directory again, so materialize the result
    before reusing it.
    """
    folder = FileSystem(spark, folder).resolved(folder)
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    listing_df = spark.sql(
        "SELECT '' path, false is_file, CAST(NULL AS timestamp_ntz) modified_at"
    )
    for depth in range(1, _PARALLEL_DEPTH + 1):
        expand = partial(
            _expand_directories, folder=folder, recursive=depth == _PARALLEL_DEPTH
        )
        listing_df = listing_df.mapInArrow(expand, _LISTING_DDL).repartition(
            num_partitions, "path"
        )
    return (
        listing_df.filter("is_file")
        .mapInArrow(
            partial(_read_contents, folder=folder), f"{_LISTING_DDL}, content binary"
        )
        .drop("is_file")
    )


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Call :func:`read_files` and parse both IDs from ``<station_id>/.../<id>.<extension>`` paths.

    Both IDs are null if the path does not match. A file name may start with a UTC timestamp, as in
    ``2025-03-02T042000.25_17.txt``. It overrides ``modified_at``, so the time survives copying.
    """
    station_str, timestamp_str, id_str = (
        F.regexp_extract("path", _RESPONSE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    path_timestamp = F.regexp_replace(
        timestamp_str, r"T(\d\d)(\d\d)", "T$1:$2:"
    ).try_cast("timestamp_ntz")
    station_id = station_str.try_cast("long")
    response_id = id_str.try_cast("long")
    has_ids = station_id.isNotNull() & response_id.isNotNull()
    is_valid = has_ids & ((timestamp_str == "") | path_timestamp.isNotNull())
    return read_files(spark, folder).withColumns(
        {
            "station_id": F.when(is_valid, station_id),
            "id": F.when(is_valid, response_id),
            "modified_at": F.coalesce(path_timestamp, "modified_at"),
        }
    )


def _write_contents(batches: Batches, folder: str) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    for batch in batches:
        paths = [PurePosixPath(path) for path in batch["path"].to_pylist()]
        if any(path.is_absolute() or ".." in path.parts for path in paths):
            raise ValueError(f"A path leads out of {folder}")
        for parent in {path.parent for path in paths}:
            filesystem.create_dir(str(root / parent))
        for path, content in zip(paths, batch["content"].to_pylist()):
            with filesystem.open_output_stream(
                str(root / path), compression=None
            ) as stream:
                stream.write(content)
        yield batch.select(["path"])


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each ``content`` to its relative ``path`` in a new directory; return the file count."""
    filesystem = FileSystem(files_df.sparkSession, folder)
    if filesystem.exists(folder):
        raise FileExistsError(f"{folder} exists already")
    filesystem.make_folder(folder)
    write_batches = partial(_write_contents, folder=filesystem.resolved(folder))
    return (
        files_df.select("path", "content")
        .mapInArrow(write_batches, "path string")
        .count()
    )

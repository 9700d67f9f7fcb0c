"""Landing zone: raw messages as plain Parquet partitioned by ``utc_date``, for batch or streaming.

Each message is stored in exactly one file, whose name never changes. Streaming readers track
files by name, so they never receive a message twice.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import dated
from skyledger.sources.filesystem import FileSystem

_COLUMNS = ["payload_id", "station_id", "received_at", "body", "utc_date"]
_DEDUP_KEY = ["utc_date", "payload_id"]


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all landed messages, including the ``utc_date`` partition column."""
    return spark.read.schema(f"{schemas.MESSAGES_SCHEMA}, utc_date date").parquet(
        landing_path
    )


def append_new_messages(messages: DataFrame, landing_path: str) -> None:
    """Append the messages whose ``payload_id`` is not already in their date partition."""
    spark = messages.sparkSession
    df = dated(messages, "received_at").select(_COLUMNS)
    if FileSystem(spark, landing_path).names(landing_path, "utc_date="):
        aggregates = F.collect_set("utc_date"), F.min("payload_id"), F.max("payload_id")
        days, min_id, max_id = df.agg(*aggregates).first()
        in_range = F.col("utc_date").isin(days) & F.col("payload_id").between(
            min_id, max_id
        )
        df = df.join(
            read_landing(spark, landing_path).filter(in_range), _DEDUP_KEY, "left_anti"
        )
    df.write.parquet(landing_path, mode="append", partitionBy="utc_date")


def apply_corrections(
    messages: DataFrame, landing_path: str, days: Sequence[str]
) -> None:
    """Update the stored messages for ``days`` from ``messages``, and remove those with no match.

    Overwriting the partitions would destroy raw data and change every file name. Instead, each
    file is replaced by its corrected version, and the original is moved to ``_replaced``, which
    readers ignore. Rerun this if it is interrupted.
    """
    spark = messages.sparkSession
    filesystem = FileSystem(spark, landing_path)
    backup_dir = f"{landing_path}/_replaced/{uuid.uuid4().hex}"
    files_by_day = {
        day: filesystem.names(f"{landing_path}/utc_date={day}", "part-") for day in days
    }
    if not any(files_by_day.values()):
        return
    existing_df = read_landing(spark, landing_path).select(
        *_DEDUP_KEY, F.col("_metadata.file_name").alias("file")
    )
    df = dated(messages, "received_at").select(_COLUMNS)
    corrected_df = df.join(
        existing_df.filter(F.col("utc_date").cast("string").isin(*days)), _DEDUP_KEY
    )
    corrected_df.repartition("utc_date", "file").write.parquet(
        f"{backup_dir}/new", partitionBy=["utc_date", "file"]
    )
    for day in days:
        partition = f"utc_date={day}"
        filesystem.make_folder(f"{backup_dir}/{partition}")
        for file_name in files_by_day[day]:
            filesystem.move(
                f"{landing_path}/{partition}/{file_name}",
                f"{backup_dir}/{partition}/{file_name}",
            )
            staging_dir = f"{backup_dir}/new/{partition}/file={file_name}"
            for part_file in filesystem.names(staging_dir, "part-"):
                filesystem.move(
                    f"{staging_dir}/{part_file}",
                    f"{landing_path}/{partition}/{file_name}",
                )

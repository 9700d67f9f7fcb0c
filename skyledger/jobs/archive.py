"""Jobs that build tables derived from the observation archive.

One-off copies are plain Parquet partitioned by ``utc_date``, and fail if the target exists.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import dated
from skyledger.operators import message_health, quality, rollups
from skyledger.operators.messages import add_dewpoint, to_observations
from skyledger.sensors import DEFAULT_DICTIONARY, FieldDictionary
from skyledger.sources.database import Database, get_key_range, read_observations
from skyledger.sources.feeds import collect_valid_ranges
from skyledger.sources.table import TARGET_FILE_BYTES, Load, Table, rebalance_by_day


def _write_and_read_back(
    df: DataFrame, target: str, time_col: str = "timestamp_utc", *, regroup: bool = True
) -> DataFrame:
    """Write ``df`` partitioned by date and read it back.

    Pass ``regroup=False`` to skip the rebalance if ``df`` still has the archive's partitioning.
    """
    output_df = (
        rebalance_by_day(dated(df, time_col)) if regroup else dated(df, time_col)
    )
    output_df.write.partitionBy("utc_date").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).drop("utc_date")


def backfill_dewpoint(archive: DataFrame, target: str) -> DataFrame:
    """Write a copy of the archive with the dew point added, and return the copy."""
    return _write_and_read_back(add_dewpoint(archive), target, regroup=False)


def dedupe_archive(archive: DataFrame, target: str) -> DataFrame:
    """Deduplicate the archive by station and timestamp, then write and return the result."""
    return _write_and_read_back(quality.deduplicate_archive(archive), target)


def clean_archive(
    archive: DataFrame, sensor_fields: DataFrame, target: str, report: str
) -> DataFrame:
    """Write the archive with implausible readings nulled, and write and return a report of them."""
    valid_ranges = collect_valid_ranges(sensor_fields)
    _write_and_read_back(
        quality.nullify_implausible_readings(archive, valid_ranges),
        target,
        regroup=False,
    )
    return _write_and_read_back(
        quality.find_implausible_readings(archive, valid_ranges), report
    )


def roll_up_hours(archive: DataFrame, target: str) -> DataFrame:
    """Write and return the hourly rollup for each station."""
    return _write_and_read_back(rollups.hourly_rollup(archive), target, "hour_start")


def start_daily_statistics(archive: DataFrame, target: str) -> None:
    """Initialize the per-sensor daily statistics from the archive. Reruns have no effect."""
    _merge_statistics(archive, target, Load("archive"))


def update_daily_statistics(
    messages: DataFrame,
    target: str,
    load: Load,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
) -> None:
    """Merge a batch of messages into the daily statistics. Retrying a load is idempotent."""
    _merge_statistics(to_observations(messages, dictionary), target, load)


def _merge_statistics(observations: DataFrame, target: str, load: Load) -> None:
    table = Table(observations.sparkSession, target)
    table.merge(
        rollups.daily_statistics(observations), rollups.add_daily_statistics, load
    )


def sketch_traffic(messages: DataFrame, target: str, load: Load | None = None) -> None:
    """Append hourly sketches of senders and bodies. Sketches for the same hour merge on read."""
    sketches = message_health.hourly_traffic_sketches(messages)
    Table(messages.sparkSession, target, day_column=None).append(sketches, load)


def offload_database(spark: SparkSession, database: Database, target: str) -> None:
    """Incrementally copy database observations to a date-partitioned table for analysis.

    Only rows with an id above the high-water mark are copied, so run this between database loads.
    The high-water mark is committed atomically with the rows, so a repeated or interrupted run
    creates no duplicates.
    """
    table = Table(spark, target)
    if key_range := get_key_range(
        spark, database, after=table.last_load(database.table)
    ):
        table.append(
            dated(read_observations(spark, database, key_range)),
            Load(database.table, key_range[1]),
        )
    elif not table.exists():
        table.append(dated(read_observations(spark, database).limit(0)))


def compact_table(
    spark: SparkSession, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact a table's small files to about ``file_bytes`` each, allowing concurrent appends.

    Returns the reduction in file count per date partition. Readers see either the old files or
    the new ones, never both.
    """
    return Table(spark, target).compact(file_bytes)

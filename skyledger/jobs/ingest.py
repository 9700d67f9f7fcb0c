"""Push feed jobs: land raw messages, store valid observations and quarantine rejected messages."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import dated, utc_date
from skyledger.operators.messages import (
    CAUSE_COLUMNS,
    validate_messages,
    observation_columns,
    split_by_target_schema,
    to_observations,
    with_rejection_cause,
)
from skyledger.operators.verdicts import rejected, status
from skyledger.scratch import eager_shuffle_cleanup, stored
from skyledger.sensors import DEFAULT_DICTIONARY, FieldDictionary
from skyledger.sources.database import (
    Database,
    append_observations,
    ensure_table,
    read_observations,
)
from skyledger.sources.files import read_saved_responses
from skyledger.sources.landing import append_new_messages, apply_corrections
from skyledger.sources.table import Load, Table, rebalance_by_day

_ID_COLUMNS = ["payload_id", "station_id"]
_MESSAGE_COLUMNS = [*_ID_COLUMNS, "received_at", "body"]


def land_messages(
    messages: DataFrame, landing: str, replace_days: Sequence[str] = ()
) -> None:
    """Store raw messages unmodified, partitioned by day, skipping any that were already landed.

    A late message is appended to its day's partition without affecting existing rows. Only the
    partitions in ``replace_days`` (ISO dates) are overwritten with their rows from ``messages``.
    """
    apply_corrections(messages, landing, replace_days)
    append_new_messages(messages, landing)


def land_message_files(spark: SparkSession, folder: str, landing: str) -> None:
    """Append messages saved one per file as ``<station_id>/.../<payload_id>.txt`` to ``landing``.

    The receipt time is parsed from a file name such as ``2025-03-02T042000.25_17.txt``, falling
    back to the file's modification time. An invalid path fails the job before anything is landed.
    """
    invalid_path_error = F.raise_error(
        F.concat(F.lit("Not the path of a message: "), "path")
    )
    with eager_shuffle_cleanup(spark):
        messages = read_saved_responses(spark, folder).select(
            F.coalesce("id", invalid_path_error).alias("payload_id"),
            "station_id",
            F.col("modified_at").alias("received_at"),
            F.col("content").alias("body"),
            utc_date("modified_at"),
        )
        deduplicated = rebalance_by_day(messages.dropDuplicates(["payload_id"]))
        append_new_messages(stored(deduplicated, "messages"), landing)


def _build_quarantine_rows(
    validated: DataFrame, dictionary: FieldDictionary, *extra_cols: str
) -> DataFrame:
    rejected_df = with_rejection_cause(rejected(validated), dictionary)
    return rejected_df.select(
        *_MESSAGE_COLUMNS,
        "reason",
        *CAUSE_COLUMNS,
        *extra_cols,
        utc_date("received_at")
    )


def ingest_messages(
    messages: DataFrame,
    target: str,
    quarantine: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    load: Load | None = None,
) -> None:
    """Append one observation per accepted message to the target, and quarantine the rest.

    Passing a ``load`` id makes retries idempotent. Neither write shuffles; validating the input
    again for the quarantine is cheaper than caching all of it.
    """
    spark = messages.sparkSession
    validated = validate_messages(messages, dictionary)
    Table(spark, target).append(dated(to_observations(messages, dictionary)), load)
    Table(spark, quarantine).append(_build_quarantine_rows(validated, dictionary), load)


def ingest_checked(
    messages: DataFrame,
    target: str,
    quarantine: str,
    target_columns: Collection[str],
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    load: Load | None = None,
) -> None:
    """Ingest into a target with a fixed schema, quarantining messages that need a missing column.

    The catalog provides no types, so target columns that no message populates are written as null
    strings.
    """
    spark = messages.sparkSession
    observations, rejected_df = split_by_target_schema(
        messages, target_columns, dictionary
    )
    # Spark column names are case-insensitive, so names that differ only in case are stored once.
    unused_cols = {name.lower(): name for name in target_columns}
    for name in (*observation_columns(dictionary), "utc_date", "replayed"):
        unused_cols.pop(name.lower(), None)
    null_cols = (
        F.lit(None).cast("string").alias(name) for name in unused_cols.values()
    )
    Table(spark, target).append(dated(observations.select("*", *null_cols)), load)
    Table(spark, quarantine).append(
        _build_quarantine_rows(rejected_df, dictionary, "missing_columns"), load
    )


def account_for_messages(
    spark: SparkSession, target: str, quarantine: str
) -> DataFrame:
    """Return each message's ingestion status from the tables written by :func:`ingest_checked`."""
    observations = Table(spark, target).read()
    value_cols = [
        name
        for name, dtype in observations.dtypes
        if dtype in ("double", "timestamp_ntz")
    ]
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in value_cols)
    rejected_df = (
        Table(spark, quarantine).read().withColumn("columns_written", F.lit(0))
    )
    return (
        observations.select(*_ID_COLUMNS, non_null_count.alias("columns_written"))
        .unionByName(rejected_df, allowMissingColumns=True)
        .select(*_ID_COLUMNS, status(), "reason", "missing_columns", "columns_written")
    )


def replay_quarantine(
    spark: SparkSession,
    target: str,
    quarantine: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
) -> None:
    """Evolve the target schema to all observation columns and re-ingest quarantined messages.

    The new columns and rows are added in one commit; existing rows are not rewritten and read
    those columns as null. Recovered rows keep their receipt time and are flagged ``replayed``. Only
    messages that still fail remain quarantined. The target is written first and skips existing
    ids, so an interrupted or repeated replay neither loses nor duplicates a message.
    """
    target_table = Table(spark, target)
    quarantine_table = Table(spark, quarantine)
    messages = quarantine_table.read().select(*_MESSAGE_COLUMNS)
    recovered = to_observations(messages, dictionary).select(
        "*", F.lit(True).alias("replayed"), utc_date()
    )
    target_table.append_new(recovered, ["payload_id"])
    quarantine_table.replace(
        _build_quarantine_rows(validate_messages(messages, dictionary), dictionary),
        quarantine_table.days(),
    )


def load_database(
    messages: DataFrame,
    database: Database,
    quarantine: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    load: Load | None = None,
) -> None:
    """Insert one observation per accepted message into a database, and quarantine the rest.

    If the database table lacks a reading column, only messages containing that reading are
    rejected. Retries are idempotent for the database, and for the quarantine if ``load`` is given.
    """
    spark = messages.sparkSession
    columns = ensure_table(to_observations(messages, dictionary), database)
    observations, rejected_df = split_by_target_schema(messages, columns, dictionary)
    append_observations(observations, database)
    Table(spark, quarantine).append(
        _build_quarantine_rows(rejected_df, dictionary, "missing_columns"), load
    )


def reconcile_database(spark: SparkSession, database: Database) -> DataFrame:
    """Summarise the database's rows per station and day, for reconciliation with the source."""
    observations = read_observations(spark, database)
    double_cols = [name for name, dtype in observations.dtypes if dtype == "double"]
    finite_count = F.size(
        F.filter(F.array(*double_cols), lambda value: F.abs(value) < math.inf)
    )
    dewpoint = F.col("dewpoint_temp")
    return observations.groupBy("station_id", utc_date()).agg(
        F.count("*").alias("row_count"),
        F.min("timestamp_utc").alias("first_time"),
        F.max("timestamp_utc").alias("last_time"),
        F.sum(finite_count).alias("finite_values"),
        F.max(F.when(F.abs(dewpoint) < math.inf, dewpoint)).alias("dewpoint_max"),
    )

"""Queries on the messages that loggers push."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.evaluation import lookup
from skyledger.jobs import archive, ingest
from skyledger.operators import coverage, message_health, messages, tokens
from skyledger.scratch import materialize, new_scratch_path
from skyledger.sensors import READING_COLUMNS
from skyledger.sources.database import OBSERVATION_TABLE, embedded_database
from skyledger.sources.feeds import Network, collect_catalog_columns
from skyledger.sources.landing import read_landing
from skyledger.sources.table import Table
from skyledger.streaming.ingest import ingest_table_stream
from skyledger.streaming.runner import replay


def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all messages, quarantining rejected ones, and return the observation table."""
    network = Network(spark, folder)
    target_path = new_scratch_path(spark, "observations")
    quarantine_path = new_scratch_path(spark, "quarantine")
    ingest.ingest_messages(
        network.messages(), target_path, quarantine_path, network.dictionary()
    )
    return Table(spark, target_path).read().select(messages.observation_columns())


def quarantine_with_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all messages and return the quarantined ones, each with its offending token."""
    network = Network(spark, folder)
    target_path = new_scratch_path(spark, "observations")
    quarantine_path = new_scratch_path(spark, "quarantine")
    ingest.ingest_messages(
        network.messages(), target_path, quarantine_path, network.dictionary()
    )
    quarantined_df = (
        Table(spark, quarantine_path)
        .read()
        .withColumn("body_sha256", F.sha2("body", 256))
    )
    return quarantined_df.drop("body", "utc_date")


def compact_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the observation table during streaming ingest; return it with daily file counts."""
    network = Network(spark, folder)
    target_path = new_scratch_path(spark, "observations")
    files_removed = Counter()
    quarantine_path = new_scratch_path(spark, "quarantine")
    dictionary = network.dictionary()

    def ingest_while_compacting(
        stream_df: DataFrame, **stream_options
    ) -> StreamingQuery:
        query = ingest_table_stream(
            stream_df,
            target_path,
            quarantine_path,
            dictionary=dictionary,
            **stream_options,
        )
        files_removed.update(archive.compact_table(spark, target_path))
        return query

    replay(ingest_while_compacting, [network.messages()])
    files_removed.update(archive.compact_table(spark, target_path))
    table = Table(spark, target_path)
    day = F.col("utc_date").cast("string")
    files_remaining = Counter(
        {date: len(table.read([date]).inputFiles()) for date in table.days()}
    )
    return table.read().select(
        *messages.observation_columns(),
        lookup(files_remaining + files_removed, day, "bigint").alias("files_written"),
        lookup(files_remaining, day, "bigint").alias("files_left"),
    )


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's all-or-nothing ingest status, response code and rejection reason."""
    network = Network(spark, folder)
    return messages.ingest_status(network.messages(), network.dictionary())


def _ingest_into_catalog_table(network: Network) -> tuple[str, str]:
    target_path = new_scratch_path(network.spark, "observations")
    quarantine_path = new_scratch_path(network.spark, "quarantine")
    columns = collect_catalog_columns(network.catalog(), OBSERVATION_TABLE)
    ingest.ingest_checked(
        network.messages(), target_path, quarantine_path, columns, network.dictionary()
    )
    return target_path, quarantine_path


def ingest_checked_against_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages against the database catalog's schema and return each message's outcome."""
    return ingest.account_for_messages(
        spark, *_ingest_into_catalog_table(Network(spark, folder))
    )


def replay_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog table, evolve its schema to all sensors and replay the quarantine."""
    network = Network(spark, folder)
    target_path, quarantine_path = _ingest_into_catalog_table(network)
    ingest.replay_quarantine(spark, target_path, quarantine_path, network.dictionary())
    observations_df = (
        Table(spark, target_path)
        .read()
        .withColumn("replayed", F.col("replayed").eqNullSafe(True))
    )
    return observations_df.select(
        "payload_id",
        "station_id",
        "timestamp_utc",
        "replayed",
        *READING_COLUMNS,
        "dewpoint_temp",
    )


def load_observation_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages into an embedded database and summarise it per station and day."""
    network = Network(spark, folder)
    quarantine_path = new_scratch_path(spark, "quarantine")
    with embedded_database(spark) as database:
        ingest.load_database(
            network.messages(), database, quarantine_path, network.dictionary()
        )
        return materialize(ingest.reconcile_database(spark, database))


def landed_digests(spark: SparkSession, landing: str) -> DataFrame:
    """Read the messages in a landing directory, replacing each body with its size and digest."""
    digest_columns = {
        "body_bytes": F.length("body").cast("long"),
        "body_sha256": F.sha2("body", 256),
    }
    return read_landing(spark, landing).withColumns(digest_columns).drop("body")


def land_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw messages partitioned by day and read back each one's size and digest."""
    landing = new_scratch_path(spark, "landing")
    ingest.land_messages(Network(spark, folder).messages(), landing)
    return landed_digests(spark, landing)


def message_token_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens that cause a message to be rejected or that are silently dropped."""
    network = Network(spark, folder)
    return tokens.find_token_faults(network.messages(), network.dictionary())


def ingest_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected messages per station-day to find failing and unknown senders."""
    network = Network(spark, folder)
    return message_health.daily_health(
        network.messages(), network.stations(), network.dictionary()
    )


def unknown_sensor_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that ingestion drops, to find new sensors and misspellings."""
    network = Network(spark, folder)
    return message_health.find_unknown_keys(network.messages(), network.dictionary())


def resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate messages that a logger resent within a minute."""
    return message_health.find_resent_messages(Network(spark, folder).messages())


def held_back_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of late-arriving messages, whose stored timestamps are later than scheduled."""
    network = Network(spark, folder)
    return coverage.find_delayed_bursts(network.messages(), network.stations())


def sensor_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the sensors that each station reports, with first-seen time and reliability."""
    network = Network(spark, folder)
    observations_df = messages.to_observations(network.messages(), network.dictionary())
    return message_health.sensor_inventory(observations_df)


def approx_distinct_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly, daily and total distinct senders and bodies from stored hourly sketches."""
    sketches_path = new_scratch_path(spark, "traffic-sketches")
    archive.sketch_traffic(Network(spark, folder).messages(), sketches_path)
    return message_health.traffic_estimates(Table(spark, sketches_path).read())

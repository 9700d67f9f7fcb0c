"""Poll feed jobs: poll loggers, store their records and use them to backfill the archive."""

from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import dated, utc_date
from skyledger.operators import polled
from skyledger.operators.responses import (
    validate_responses,
    to_record_rows,
    record_history,
    response_outcomes,
    zip_readings,
)
from skyledger.operators.verdicts import filter_accepted, rejected, status
from skyledger.scratch import cached, materialize, concurrent_output_writers
from skyledger.sensors import DEFAULT_DICTIONARY, FieldDictionary
from skyledger.sources.files import read_saved_responses
from skyledger.sources.table import Load, Table, rebalance_by_day
from skyledger.sources.web import HttpClient, fetch_urls, assign_request_ids

# Logger web API path and query parameters for fetching a table's latest records as JSON.
_API_PATH = "/csapi/"
_MOST_RECENT_QUERY_PARAMS = {
    "command": "DataQuery",
    "mode": "most-recent",
    "format": "json",
}

_KEY_COLUMNS = ["response_id"]
_ID_BLOCK_BITS = 16

# Large enough that a few duplicate files share hash buckets with only a small part of an import.
_ID_HASH_BUCKETS = 4096

RECORD_COLUMNS = ["response_id", "station_id", "polled_at", "timestamp", "no", "data"]
REJECTED_COLUMNS = [
    "response_id",
    "station_id",
    "polled_at",
    "http_status",
    "reason",
    "body",
]


def poll_url(address: str, logger_table: str, records: int = 1) -> Column:
    """Build the URL that requests a table's latest ``records`` from each row's station logger."""
    query = urlencode(
        {**_MOST_RECENT_QUERY_PARAMS, "p1": records, "uri": f"dl:{logger_table}"},
        safe=":",
    )
    template = F.lit(f"{address.rstrip('/')}{_API_PATH}?{query}")
    return F.replace(
        template, F.lit("{station_id}"), F.col("station_id").cast("string")
    )


def poll_loggers(
    stations: DataFrame,
    address: str,
    logger_table: str,
    landing: str,
    client: HttpClient,
    records: int = 1,
) -> None:
    """Poll each station's logger once for its latest records, and land all raw responses.

    ``address`` is a template such as ``http://logger-{station_id}.example.org``, and
    ``logger_table`` is the table that the logger program writes to. A request that times out
    produces a row with a null status and body. ``landing`` is plain Parquet, so it can serve as
    the source of a record stream.
    """
    url = poll_url(address, logger_table, records)
    requests = assign_request_ids(
        stations.select("station_id", url.alias("url")), "response_id", client
    )
    responses = fetch_urls(requests, client, text=True, dealt=True).select(
        "response_id",
        "station_id",
        F.col("fetched_at").alias("polled_at"),
        F.col("status").alias("http_status"),
        F.col("content").cast("string").alias("body"),
        "error",
        utc_date("fetched_at"),
    )
    responses.write.mode("append").partitionBy("utc_date").parquet(landing)


def distinct_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome of each distinct response, repartitioned for writing by ``utc_date``.

    A single shuffle on day and id block both co-locates duplicates and limits the file count.
    """
    id_block = F.shiftright("response_id", _ID_BLOCK_BITS)
    outcomes = dated(response_outcomes(responses), "polled_at").withColumn(
        "_block", id_block
    )
    dedup_window = Window.partitionBy("utc_date", "_block", *_KEY_COLUMNS).orderBy(
        *_KEY_COLUMNS
    )
    repartitioned = outcomes.repartition("utc_date", "_block")
    numbered = repartitioned.withColumn("_copy", F.row_number().over(dedup_window))
    return numbered.filter(F.col("_copy") == 1).drop("_block", "_copy")


def store_records(
    responses: DataFrame, target: str, quarantine: str, load: Load | None = None
) -> None:
    """Append the record of each accepted response to the target, and quarantine the rest.

    Responses are deduplicated both within and across loads.
    """
    spark = responses.sparkSession
    with cached(distinct_outcomes(responses)) as outcomes:
        records = filter_accepted(outcomes).select(*RECORD_COLUMNS, "utc_date")
        rejected_df = rejected(outcomes).select(*REJECTED_COLUMNS, "utc_date")
        Table(spark, target).append_new(records, _KEY_COLUMNS, load)
        Table(spark, quarantine).append_new(rejected_df, _KEY_COLUMNS, load)


def store_record_history(responses: DataFrame, target: str) -> None:
    """Rebuild the history table from all responses, with records deduplicated and ranked by age."""
    history = record_history(responses).sortWithinPartitions("recency")
    Table(responses.sparkSession, target, day_column=None).replace(history)


def newest_records(spark: SparkSession, target: str, n: int = 1) -> DataFrame:
    """Return each station's latest ``n`` records from the :func:`store_record_history` table."""
    return Table(spark, target).read().filter(F.col("recency") <= n)


def _deduplicate_new_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row of ``records`` for each response id that is not in ``existing``.

    Only the ids are compared at first, to find the hash buckets that contain a duplicate or
    existing id. Full records are then shuffled for those buckets only.
    """
    bucket = F.pmod(F.xxhash64(*_KEY_COLUMNS), _ID_HASH_BUCKETS)
    existing_ids = existing.select(*_KEY_COLUMNS, F.lit(True).alias("is_stored"))
    id_counts = (
        records.groupBy(_KEY_COLUMNS).count().join(existing_ids, _KEY_COLUMNS, "left")
    )
    conflict_buckets = (
        id_counts.filter("count > 1 OR is_stored")
        .select(bucket.alias("lot"))
        .distinct()
    )
    may_conflict = bucket.isin([row.lot for row in conflict_buckets.collect()])
    deduplicated = (
        records.filter(may_conflict)
        .dropDuplicates(_KEY_COLUMNS)
        .join(existing, _KEY_COLUMNS, "left_anti")
    )
    return records.filter(~may_conflict).unionByName(deduplicated)


def import_response_files(
    spark: SparkSession, folder: str, target: str, report: str
) -> None:
    """Import responses saved as ``<station_id>/.../<response_id>.json`` into the record table.

    ``report`` is written as a new Parquet table with one validation result per file, including
    empty files. A file whose path contains no ids is rejected as 'bad_path'. The file's timestamp
    is used as the poll time.
    """
    files = materialize(read_saved_responses(spark, folder)).select(
        "path",
        F.col("id").alias("response_id"),
        "station_id",
        F.col("modified_at").alias("polled_at"),
        F.length("content").cast("long").alias("file_bytes"),
        F.coalesce(
            F.try_validate_utf8(F.col("content").cast("string")), F.lit("")
        ).alias("body"),
    )
    reason = F.when(F.isnull("response_id"), "bad_path").otherwise(F.col("reason"))
    validated = materialize(
        validate_responses(files).withColumn("reason", reason).drop("body", "parsed")
    )

    records = to_record_rows(validated).transform(dated, "polled_at")
    table = Table(spark, target)
    # Copying a file changes its timestamp and thus its partition, so check all existing ids.
    new_records = _deduplicate_new_records(records, table.read(like=records))
    with concurrent_output_writers(spark):
        table.append(rebalance_by_day(new_records))

    is_accepted = F.isnull("reason")
    zip_readings(validated).select(
        "path",
        "response_id",
        "station_id",
        "file_bytes",
        status(),
        "reason",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in ("timestamp", "no")),
        F.when(is_accepted, F.size("data")).otherwise(0).alias("value_count"),
    ).write.parquet(report)


def store_polled_observations(
    responses: DataFrame,
    stations: DataFrame,
    target: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
) -> None:
    """Append polled records to a table with the observation schema, deduplicated by response."""
    observations = polled.polled_observations(
        responses, stations, dictionary
    ).transform(dated)
    with cached(rebalance_by_day(observations)) as rebalanced:
        Table(responses.sparkSession, target).append_new(rebalanced, _KEY_COLUMNS)


def backfill_from_polls(
    archive: DataFrame,
    responses: DataFrame,
    stations: DataFrame,
    target: str,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
) -> None:
    """Upsert polled records into the target, which is initialised as a copy of the archive.

    Polled records fill null readings and add timestamps that the push feed missed. Only the
    partitions of polled days are rewritten, and the merge is idempotent.
    """
    table = Table(archive.sparkSession, target)
    table.append(polled.backfill_target(archive), Load("archive"))
    source = polled.backfill_source(
        polled.polled_observations(responses, stations, dictionary)
    )
    table.merge(source, polled.fill_from_polls)

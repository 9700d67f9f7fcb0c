"""Intermediate output of each pipeline step of the three feeds, for row-level debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import downloads, links, messages, records, responses, tokens
from skyledger.operators.links import LINK_ORDER
from skyledger.operators.verdicts import filter_accepted
from skyledger.plans.images import downloads_of
from skyledger.sensors import READING_COLUMNS
from skyledger.sources.database import OBSERVATION_TABLE
from skyledger.sources.feeds import Network, collect_catalog_columns

_TOKEN_KEYS = ["payload_id", "token_pos"]


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message to stripped text, or null if it is not valid UTF-8."""
    return messages.decode_payloads(Network(spark, folder).messages()).drop("body")


def split_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token with its key and value, which are null for malformed tokens."""
    pairs_df = tokens.split_pairs(decode_payloads(spark, folder))
    return pairs_df.select(*_TOKEN_KEYS, "token", "key", "value")


def _load_known_pairs(spark: SparkSession, folder: str) -> DataFrame:
    dictionary = Network(spark, folder).dictionary()
    pairs_df = tokens.split_pairs(decode_payloads(spark, folder), dictionary)
    return tokens.map_fields(pairs_df, dictionary)


def map_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair that has a known sensor key, with its target column."""
    return _load_known_pairs(spark, folder).select(
        *_TOKEN_KEYS, "key", "column_name", "value"
    )


def cast_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw sensor value with its parsed reading, which is null if not numeric."""
    readings_df = tokens.cast_readings(_load_known_pairs(spark, folder))
    return readings_df.select(*_TOKEN_KEYS, "column_name", "value", "reading")


def last_value_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last occurrence of each sensor key within its message."""
    return tokens.last_value_per_key(_load_known_pairs(spark, folder)).select(
        *_TOKEN_KEYS, "key", "value"
    )


def to_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted messages in wide format, with one column per reading."""
    network = Network(spark, folder)
    readings_df = messages.with_readings(network.messages(), network.dictionary())
    return filter_accepted(readings_df).select("payload_id", *READING_COLUMNS)


def add_dewpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted message's vapour pressure and derived dew point."""
    network = Network(spark, folder)
    vapour_pressure_df = filter_accepted(
        messages.with_readings(network.messages(), network.dictionary(), ["vp"])
    )
    return messages.add_dewpoint(vapour_pressure_df.select("payload_id", "vp"))


def stamp_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's ``received_at`` and the ``timestamp_utc`` it is stored with."""
    return messages.add_timestamp_utc(
        Network(spark, folder).messages().select("payload_id", "received_at")
    )


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a load into the catalog table and return each message's rejection reason, if any."""
    network = Network(spark, folder)
    dictionary = network.dictionary()
    parsed_df = messages.parse_messages(network.messages(), dictionary)
    columns = collect_catalog_columns(network.catalog(), OBSERVATION_TABLE)
    validated_df = messages.conform_to_table(parsed_df, columns, dictionary)
    return validated_df.select("payload_id", "reason", "missing_columns")


def _load_parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.parse_responses(Network(spark, folder).responses())


def parse_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each response is a single JSON object, with its field and record counts."""
    field_count, record_count = (
        F.array_size(responses.get_json_field(path, "array<variant>"))
        for path in (".head.fields", ".data")
    )
    is_object = F.col("parsed").isNotNull().alias("is_object")
    return (
        _load_parsed_responses(spark, folder)
        .select(
            "response_id",
            is_object,
            field_count.alias("fields"),
            record_count.alias("records"),
        )
        .distinct()
    )


def first_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp, number and value count of each response's first record, if present."""
    value_count = F.array_size("vals").alias("value_count")
    records_df = responses.with_first_record(_load_parsed_responses(spark, folder))
    return records_df.select("response_id", "timestamp", "no", value_count).distinct()


def field_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field names in each well-formed header, with their positions."""
    headers_df = responses.with_field_names(
        _load_parsed_responses(spark, folder)
    ).select("response_id", "names")
    exploded_names = F.posexplode("names").alias("field_pos", "name")
    return headers_df.distinct().select("response_id", exploded_names)


def zip_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field name and value pairs of each accepted response."""
    normalized_df = responses.normalize_responses(Network(spark, folder).responses())
    return records.flatten_records(normalized_df).drop("station_id", "timestamp", "no")


def gate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages of healthy runs, in which both pages loaded."""
    return links.filter_healthy_run_pages(
        Network(spark, folder).pages().drop("html")
    ).drop("status")


def _links(spark: SparkSession, folder: str, *rules: links.LinkRule) -> DataFrame:
    healthy_pages_df = links.filter_healthy_run_pages(
        links.scan_pages(Network(spark, folder).pages())
    )
    return links.filter_links(
        links.explode_images(healthy_pages_df), rules or links.DEFAULT_RULES
    )


def filter_chart_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pressure chart links from healthy runs."""
    return _links(spark, folder, links.CHART_RULE).select(*LINK_ORDER, "src")


def filter_satellite_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the satellite image links from healthy runs."""
    return _links(spark, folder, links.SATELLITE_RULE).select(*LINK_ORDER, "src")


def union_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart and satellite links in download order (charts first), keeping duplicates."""
    return _links(spark, folder).select(*LINK_ORDER, "link_no", "src")


def resolve_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each link with its page URL and resolved absolute URL."""
    return links.resolve_urls(_links(spark, folder)).select(
        *LINK_ORDER, "page_url", "src", "url"
    )


def asset_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct URL with its file name and its path under ``images``."""
    urls_df = resolve_urls(spark, folder).select("url").dropna().distinct()
    return links.with_asset_paths(urls_df, "images")


def count_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links found by each healthy run."""
    return links.count_links(Network(spark, folder).pages())


def latest_asset_per_name(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the harvest and return the latest successful download per file name."""
    saved_df = downloads_of(Network(spark, folder)).filter(downloads.is_saved())
    metadata_df = saved_df.select(
        "file_name", *LINK_ORDER, "url", "content_bytes", "content_sha256"
    )
    return downloads.latest_per_file_name(metadata_df).drop("page_rank", "img_pos")

"""Parse pushed ``key=value`` messages into typed observations.

A message is accepted or rejected as a whole. Every transformation is row-level, so ingestion
needs no shuffle or Python worker and runs unchanged on streaming DataFrames.
"""

import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import once
from skyledger.functions.numbers import NUMBER_PATTERN, normalize_for_cast
from skyledger.functions.readings import dewpoint
from skyledger.functions.times import period_start
from skyledger.operators.verdicts import filter_accepted, rejected, status
from skyledger.sensors import DEFAULT_DICTIONARY, FieldDictionary, keys_by_column

CAUSE_COLUMNS = ("token_pos", "token", "sensor_key", "bad_value")

_ID_COLUMNS = ("payload_id", "station_id", "timestamp_utc")

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add ``text``: the whitespace-trimmed body, or null if the body is not valid UTF-8."""
    text = F.try_validate_utf8(F.col("body").cast("string"))
    return messages.withColumn("text", once(F.btrim(text, F.lit(_WHITESPACE_CHARS))))


def _tokens() -> Column:
    """Return ``text`` with a trailing comma, so that every token is comma-terminated."""
    return F.concat("text", F.lit(","))


def _key_alternation_pattern(keys: Iterable[str]) -> str:
    """Build a regex that matches exactly the given keys."""
    alternatives = [re.escape(key) for key in keys if "," not in key] or ["(?!)"]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )


def unknown_key_pattern(dictionary: FieldDictionary) -> str:
    """Build a regex that matches the key of a pair unless it is a known sensor key."""
    return f"(?!{_key_alternation_pattern(dictionary)}=)[^,=]*+"


def _valid_prefix_pattern(dictionary: FieldDictionary) -> str:
    """Build a regex that matches all tokens before the first invalid one."""
    valid_token_patterns = [
        r"\w++=-?+\d++\.?+\d*+,",  # Fast path: try the common format first, as it is the cheapest.
        rf"[^,=]*+={NUMBER_PATTERN},",
        rf"{unknown_key_pattern(dictionary)}=[^,=]*+,",
    ]
    return rf"\A(?:{'|'.join(valid_token_patterns)})*+"


def _first_invalid_token(dictionary: FieldDictionary) -> Column:
    """Return the first invalid token with its trailing comma, or '' if all tokens are valid."""
    return F.regexp_extract(
        _tokens(), f"{_valid_prefix_pattern(dictionary)}([^,]*+,)?", 1
    )


def validate_messages(
    messages: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Add ``text`` and the rejection ``reason``, which is null for accepted messages.

    Invalid UTF-8 yields 'bad_encoding'. Otherwise the first invalid token determines the reason:
    'malformed_pair' if it does not have exactly one '=', or 'bad_number' if a known key has a
    non-numeric value.
    """
    invalid_token = _first_invalid_token(dictionary)
    reason = (
        F.when(F.col("text").isNull(), "bad_encoding")
        .when(invalid_token == "", None)
        .when(invalid_token.rlike(r"\A[^=]*+=[^=]*+\z"), "bad_number")
        .otherwise("malformed_pair")
    )
    return decode_payloads(messages).withColumn("reason", once(reason))


def with_rejection_cause(
    validated: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Add the ``token`` that caused the rejection, if any, and its zero-based ``token_pos``.

    For 'bad_number', ``sensor_key`` and ``bad_value`` hold the token's untrimmed key and value.
    """
    has_token = F.col("reason").isin("malformed_pair", "bad_number")
    token = F.when(
        has_token, F.substring_index(_first_invalid_token(dictionary), ",", 1)
    )
    position = F.regexp_count(
        F.regexp_extract(_tokens(), _valid_prefix_pattern(dictionary), 0), F.lit(",")
    )
    pair = F.when(F.col("reason") == "bad_number", F.col("token"))
    key, value = (F.substring_index(pair, "=", side) for side in (1, -1))
    with_token = validated.withColumns(
        {"token_pos": F.when(has_token, position), "token": token}
    )
    return with_token.withColumns({"sensor_key": key, "bad_value": value})


def ingest_status(
    messages: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Return each message's validation result and the HTTP status code for its sender."""
    http_status = (
        F.when(F.col("reason").isNull(), 200).otherwise(500).alias("http_status")
    )
    return validate_messages(messages, dictionary).select(
        "payload_id", "station_id", status(), http_status, "reason"
    )


def to_wide(
    validated: DataFrame,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add all reading columns, or only ``columns``; null if absent or the message is rejected.

    A single regex pass puts the values in column order: the pattern has one capture group per
    column, and each group retains its last match. A separate search per column would generate a
    method too large for the JVM to compile.
    """
    column_keys = keys_by_column(dictionary)
    columns = columns or list(column_keys)
    pairs_pattern = "|".join(
        f"{_key_alternation_pattern(column_keys[column])}=([^,]*+)"
        for column in columns
    )
    replacement = ",".join(f"${group}" for group, _ in enumerate(columns, start=1))
    ordered_csv = F.regexp_replace(
        _tokens(), rf"\A(?:(?:{pairs_pattern}|[^,]*+),)*+", replacement
    )
    raw_values = F.when(
        F.isnull("reason"), F.split(normalize_for_cast(ordered_csv), ",")
    )
    values = F.transform(
        raw_values, lambda text: F.when(text != "", text.cast("double"))
    )
    readings = {
        column: F.get("_values", position) for position, column in enumerate(columns)
    }
    return (
        validated.withColumn("_values", once(values))
        .withColumns(readings)
        .drop("_values")
    )


def add_dewpoint(df: DataFrame) -> DataFrame:
    """Add ``dewpoint_temp``, derived from the vapour pressure ``vp``."""
    return df.withColumn("dewpoint_temp", dewpoint(F.col("vp")))


def add_timestamp_utc(messages: DataFrame) -> DataFrame:
    """Add ``timestamp_utc``: ``received_at`` truncated to the second.

    Messages carry no event time. Using the receive time rather than the processing time keeps
    replays deterministic.
    """
    return messages.withColumn("timestamp_utc", period_start("received_at", 1))


def with_readings(
    messages: DataFrame,
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``timestamp_utc``, ``reason`` and the requested reading columns to every message."""
    return to_wide(
        validate_messages(add_timestamp_utc(messages), dictionary), dictionary, columns
    )


def parse_messages(
    messages: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Add ``reason`` and all observation columns to every message, including rejected ones."""
    return add_dewpoint(with_readings(messages, dictionary))


def observation_columns(dictionary: FieldDictionary = DEFAULT_DICTIONARY) -> list[str]:
    """Return the column names of the observation table, in order."""
    return [*_ID_COLUMNS, *keys_by_column(dictionary), "dewpoint_temp"]


def to_observations(
    messages: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Return one observation per accepted message, with no conversion, range checks or merging."""
    return filter_accepted(parse_messages(messages, dictionary)).select(
        observation_columns(dictionary)
    )


def conform_to_table(
    parsed: DataFrame,
    target_columns: Collection[str],
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
) -> DataFrame:
    """Reject messages as 'unknown_column' if they populate a column the target schema lacks.

    Adds ``missing_columns``, a sorted, comma-separated list of those columns.
    """
    value_columns = sorted(
        [*keys_by_column(dictionary), "dewpoint_temp", "timestamp_utc"]
    )
    missing_names = (
        F.when(F.col(c).isNotNull(), c)
        for c in value_columns
        if c not in target_columns
    )
    missing_csv = F.when(
        F.col("reason").isNull(), F.nullif(F.concat_ws(",", *missing_names), F.lit(""))
    )
    reason = F.when(F.col("missing_columns").isNull(), F.col("reason")).otherwise(
        "unknown_column"
    )
    return parsed.withColumn("missing_columns", missing_csv).withColumn(
        "reason", reason
    )


def split_by_target_schema(
    messages: DataFrame,
    target_columns: Collection[str],
    dictionary: FieldDictionary = DEFAULT_DICTIONARY,
) -> tuple[DataFrame, DataFrame]:
    """Return conforming observations, with only the target's readings, and rejected messages."""
    missing_columns = [
        name for name in keys_by_column(dictionary) if name not in target_columns
    ]
    output_columns = [
        name
        for name in observation_columns(dictionary)
        if name in target_columns or name in _ID_COLUMNS
    ]
    fully_parsed = parse_messages(messages, dictionary)
    # The schema check needs only the readings missing from the target, plus vp for the dew point.
    partially_parsed = add_dewpoint(
        with_readings(messages, dictionary, sorted({*missing_columns, "vp"}))
    )
    return (
        filter_accepted(
            conform_to_table(fully_parsed, target_columns, dictionary)
        ).select(output_columns),
        rejected(conform_to_table(partially_parsed, target_columns, dictionary)),
    )

"""Token-level message parsing, for inspecting raw logger payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import lookup, once
from skyledger.functions.numbers import is_number, parse_number
from skyledger.operators.messages import decode_payloads
from skyledger.sensors import DEFAULT_DICTIONARY, FieldDictionary

# Matches every token once, and captures 'key=' from those that have exactly one '='.
_TOKEN_PATTERN = r"([^,=]*+=)[^,=]*+,|[^,]*+,"


def split_pairs(
    decoded_df: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Explode ``text`` into one row per comma-separated ``token``, with a zero-based ``token_pos``.

    ``key`` and ``value`` are null unless the token has exactly one '='. ``overridden`` is true if
    a later pair in the same message has the same sensor key. Each sensor's last position is
    computed once per message, so the cost is linear in the number of tokens.
    """
    token = F.col("token")
    reversed_prefixes = F.col("_heads_backwards")
    prefixes = F.regexp_extract_all(F.concat("text", F.lit(",")), F.lit(_TOKEN_PATTERN))
    sensor_prefixes = F.lit([f"{key}=" for key in dictionary]).cast("array<string>")
    last_positions = F.transform(
        sensor_prefixes,
        lambda p: F.size(reversed_prefixes) - F.array_position(reversed_prefixes, p),
    )
    is_pair = F.length(token) - F.length(F.replace(token, F.lit("="))) == 1
    key = F.when(is_pair, F.substring_index(token, "=", 1))
    is_last = F.array_contains("_last_places", F.col("token_pos").cast("long"))
    return (
        decoded_df.withColumn("_heads_backwards", once(F.reverse(prefixes)))
        .withColumn("_last_places", last_positions)
        .select("*", F.posexplode(F.split("text", ",")).alias("token_pos", "token"))
        .withColumns(
            {
                "key": key,
                "value": F.when(is_pair, F.substring_index(token, "=", -1)),
                "overridden": is_pair & ~is_last & key.isin(*dictionary),
            }
        )
        .drop("body", "text", "_heads_backwards", "_last_places")
    )


def map_fields(
    pairs_df: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Keep the pairs whose key exactly matches a sensor key, and add the mapped ``column_name``."""
    mapped_df = pairs_df.withColumn(
        "column_name", lookup(dictionary, F.col("key"), "string")
    )
    return mapped_df.filter(F.col("column_name").isNotNull())


def cast_readings(pairs_df: DataFrame) -> DataFrame:
    """Add ``reading``: the pair's value as a double, or null if it is not numeric."""
    return pairs_df.withColumn("reading", parse_number(F.col("value")))


def last_value_per_key(pairs_df: DataFrame) -> DataFrame:
    """Keep the last occurrence of each sensor key within its message."""
    return pairs_df.filter(~F.col("overridden"))


def find_token_faults(
    messages_df: DataFrame, dictionary: FieldDictionary = DEFAULT_DICTIONARY
) -> DataFrame:
    """Return the tokens that cause a message to be rejected or that ingestion silently drops."""
    fault = (
        F.when(F.col("key").isNull(), "malformed_pair")
        .when(~F.col("key").isin(*dictionary), "unknown_key")
        .when(~is_number(F.col("value")), "bad_number")
        .when(F.col("overridden"), "overridden")
    )
    return (
        split_pairs(decode_payloads(messages_df), dictionary)
        .select("payload_id", "token_pos", "station_id", "token", fault.alias("fault"))
        .filter(F.col("fault").isNotNull())
    )

"""Parse self-describing logger JSON into records with a timestamp, number and named values.

A response lists its field names in ``head.fields`` and its records in ``data``. Bodies are
parsed once into a variant, which preserves the JSON type of every value.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.evaluation import once
from skyledger.functions.json_limits import may_exceed_limits, normalize_to_limits
from skyledger.functions.times import parse_logger_time
from skyledger.functions.variants import (
    json_integer,
    json_member,
    json_string,
    with_json_object,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.sequences import Ordering, with_row_number
from skyledger.operators.verdicts import filter_accepted, status
from skyledger.scratch import materialize

_RECORD_DDL = "struct<time: variant, no: variant, vals: array<variant>>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the ``parsed`` column, which is null unless the body is a single JSON object.

    Read its fields with :func:`get_json_field`. Bodies that exceed Spark's parser limits are
    normalized first. Batch input is scanned for such bodies up front, so that no Python worker is
    needed when there are none.
    """
    body = F.col("body")
    if responses.isStreaming or not responses.filter(may_exceed_limits(body)).isEmpty():
        body = normalize_to_limits(body)
    normalized = responses.withColumn("_json", body)
    return with_json_object(normalized, "parsed", F.col("_json")).drop("_json")


def get_json_field(path: str, spark_type: str = "variant") -> Column:
    """Extract ``path`` (e.g. '.head') from a parsed response; null if missing or mistyped."""
    return json_member("parsed", path, spark_type)


def with_field_names(parsed: DataFrame) -> DataFrame:
    """Add ``names``: the header's field names in order, or null if any field has no name."""
    fields = get_json_field(".head.fields", "array<struct<name: variant>>")
    names = F.col("names")
    return parsed.withColumn(
        "names", F.transform(fields["name"], json_string)
    ).withColumn("names", F.when(~F.exists(names, F.isnull), names))


def _unpack_record(record: Column) -> dict[str, Column]:
    return {
        "timestamp": json_string(record["time"]),
        "no": json_integer(record["no"]),
        "vals": record["vals"],
    }


def with_first_record(parsed: DataFrame) -> DataFrame:
    """Add ``timestamp``, ``no`` and ``vals`` of the first record; null if missing or mistyped."""
    with_record = parsed.withColumn("_record", get_json_field(".data[0]", _RECORD_DDL))
    return with_record.withColumns(_unpack_record(F.col("_record"))).drop("_record")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the field names, the first record and the rejection ``reason`` (null if accepted)."""
    is_incomplete = (
        F.isnull("names") | F.isnull("timestamp") | F.isnull("no") | F.isnull("vals")
    )
    reason = (
        F.when(~is_incomplete, None)
        .when(F.isnull("body"), "no_reply")
        .when(F.isnull("parsed"), "bad_json")
        .when(F.array_size(get_json_field(".data", "array<variant>")) == 0, "no_record")
        .otherwise("missing_key")
    )
    return with_first_record(with_field_names(parse_responses(responses))).withColumn(
        "reason", once(reason)
    )


def response_status(responses: DataFrame) -> DataFrame:
    """Return each response's status, plus its timestamp string and record number if accepted."""
    record_columns = (
        F.when(F.isnull("reason"), F.col(name)).alias(name)
        for name in ("timestamp", "no")
    )
    validated = validate_responses(responses)
    return validated.select(
        "response_id", "station_id", status(), "reason", *record_columns
    ).distinct()


def accepted_polls(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the ids, ``polled_at`` and ``columns`` of accepted responses, deduplicated.

    Duplicates are removed after parsing to avoid shuffling the response bodies.
    """
    polls = filter_accepted(validate_responses(responses))
    return polls.select("response_id", "station_id", "polled_at", *columns).distinct()


def zip_readings(validated: DataFrame) -> DataFrame:
    """Add the ``data`` map by zipping ``names`` with ``vals``, truncated to the shorter array.

    A duplicate name keeps its last paired value.
    """
    length = F.least(F.array_size("names"), F.array_size("vals"))
    names = F.reverse(F.slice("names", 1, length))
    values = F.reverse(F.slice("vals", 1, length))
    distinct_names = F.array_distinct(names)

    def get_last_value(name: Column) -> Column:
        return F.element_at(values, F.array_position(names, name).cast("int"))

    has_duplicates = F.array_size(distinct_names) < length
    last_values = F.when(
        has_duplicates, F.transform(distinct_names, get_last_value)
    ).otherwise(values)
    return validated.withColumn(
        "data", F.map_from_arrays(F.reverse(distinct_names), F.reverse(last_values))
    )


def to_record_rows(validated: DataFrame) -> DataFrame:
    """Convert accepted responses to the schema of the record table."""
    return zip_readings(filter_accepted(validated)).select(
        "response_id", "station_id", "polled_at", "timestamp", "no", "data"
    )


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Return one record per accepted response, leaving names, values and timestamps unchanged."""
    return to_record_rows(validate_responses(responses)).dropDuplicates(["response_id"])


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response with its record if accepted, or its ``reason`` and body if rejected."""
    is_accepted = F.isnull("reason")
    record_columns = {
        name: F.when(is_accepted, F.col(name)) for name in ("timestamp", "no", "data")
    }
    outcomes = zip_readings(validate_responses(responses)).drop(
        "parsed", "names", "vals"
    )
    return outcomes.withColumns(
        {**record_columns, "body": F.when(~is_accepted, F.col("body"))}
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode accepted responses into well-formed records, adding ``record_pos`` and ``time``."""
    records = F.posexplode(get_json_field(".data", f"array<{_RECORD_DDL}>")).alias(
        "record_pos", "record"
    )
    return (
        filter_accepted(validate_responses(responses))
        .select("station_id", "response_id", "names", records)
        .withColumns(_unpack_record(F.col("record")))
        .withColumn("time", parse_logger_time(F.col("timestamp")))
        .dropna(subset=["time", "no", "vals"])
    )


def _deduplicate_records(
    records: DataFrame, value_column: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate by station, timestamp string and record number.

    Keeps the first occurrence in the latest response.
    """
    record = F.struct("response_id", "record_pos", value_column)
    latest = F.max_by(record, F.struct("response_id", -F.col("record_pos"))).alias(
        "copy"
    )
    deduplicated = records.groupBy("station_id", "timestamp", "no", "time").agg(
        latest, *aggregates
    )
    return deduplicated.select("*", "copy.*").drop("copy")


def most_recent_records(
    responses: DataFrame,
    n: int = 1,
    by: Sequence[str] = ("station_id",),
    order_by: Sequence[str] = ("time", "no"),
) -> DataFrame:
    """Return each logger's ``n`` latest distinct records across all accepted responses.

    Records are ranked by ``order_by`` descending. Ties are broken by highest response id, then by
    lowest record position. Each task keeps only its local top ``n`` before the shuffle by logger.
    """
    records = explode_records(responses).withColumn("value_count", F.size("vals"))
    # Duplicates cannot change the top-ranked record, so skip deduplication when n is 1.
    candidates = records if n == 1 else _deduplicate_records(records, "value_count")
    recency_window = Window.partitionBy(*by).orderBy(
        *map(F.desc, [*order_by, "response_id"]), "record_pos"
    )
    return (
        candidates.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= n)
        .select(
            "station_id", "response_id", "record_pos", "timestamp", "no", "value_count"
        )
    )


def record_history(responses: DataFrame) -> DataFrame:
    """Return each distinct record with its ``data``, ``polls`` and ``recency`` (1 is latest)."""
    poll_count = F.count_distinct("response_id").alias("polls")
    records = _deduplicate_records(
        zip_readings(explode_records(responses)), "data", poll_count
    )
    records = materialize(records.withColumn("_reversed_pos", -F.col("record_pos")))
    by_time = Ordering.by_arrival(records, "time", "no")
    oldest_first = replace(
        by_time, columns=["time", "no", "response_id", "_reversed_pos"]
    )
    numbered = with_row_number(records, oldest_first, "_number")
    return (
        join_lookup(numbered, records.groupBy("station_id").count(), ["station_id"])
        .withColumn("recency", F.col("count") - F.col("_number") + 1)
        .drop("time", "count", "_number", "_reversed_pos")
    )

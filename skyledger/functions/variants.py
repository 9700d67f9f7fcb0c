"""Read JSON values stored as variants without implicit coercion between JSON types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import lookup, once
from skyledger.functions.numbers import parse_number

# Maps Spark type name prefixes to JSON types. All other Spark types here are numeric.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def with_json_object(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Parse ``text`` into ``col_name`` for :func:`json_member`; null unless it is one JSON object.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the
    text is parsed as ``[text, sentinel]``, where the sentinel is a hash of the text. The sentinel
    is the second element only if nothing else follows the object.

    This enables ``spark.sql.variant.allowDuplicateKeys`` for the session, so that duplicate keys
    resolve to their last value. Spark has no other way to configure this.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    sentinel_matches = F.try_variant_get(col_name, "$[1]", "bigint") == sentinel
    is_object = text.rlike(r"\A[ \t\r\n]*+\{")
    return df.withColumn(col_name, once(parsed_array)).withColumn(
        col_name, once(F.when(sentinel_matches & is_object, F.col(col_name)))
    )


def json_member(col_name: str, path: str = "", spark_type: str = "variant") -> Column:
    """Extract the member at ``path``, such as '.head'; null if missing or of the wrong type."""
    return F.try_variant_get(col_name, f"$[0]{path}", spark_type)


def json_type(value: Column) -> Column:
    """Return 'number', 'string', 'boolean', 'null', 'array' or 'object'; null if missing."""
    type_name = lookup(
        _JSON_TYPES, F.substring(F.schema_of_variant(value), 1, 3), "string"
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a 64-bit integer written without quotes, fraction or exponent; otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Return a JSON number or numeric string as a double, or null for any other value."""
    # A plain cast would also convert true to 1 and accept strings such as '12d'.
    needs_strict_parse = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    parsed_number = parse_number(value.try_cast("string"))
    return F.when(needs_strict_parse, parsed_number).otherwise(value.try_cast("double"))

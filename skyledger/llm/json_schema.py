"""JSON Schema validation using only column expressions.

The value and the schema are both variants, so a single expression can validate against a catalog
of any number of schemas.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.variants import json_type

# Supported validation keywords, and annotation keywords that do not affect validation.
CHECKED_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def schema_depth(schema: Mapping) -> int:
    """Return the nesting depth of a schema. Raise ``ValueError`` on unsupported keywords."""
    if unsupported := set(schema) - CHECKED_KEYWORDS - ANNOTATIONS:
        raise ValueError(f"Unsupported JSON Schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items"), schema.get("additionalProperties")]
    subschemas += schema.get("properties", {}).values()
    return 1 + max(
        (schema_depth(sub) for sub in subschemas if isinstance(sub, Mapping)),
        default=-1,
    )


def _concat_arrays(*arrays: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def find_schema_violations(
    value: Column, schema: Column, depth: int, path: Column | None = None
) -> Column:
    """The keywords that ``value`` breaks, such as ``required:$.city``, down to ``depth``."""
    path, value_type = F.lit("$") if path is None else path, json_type(value)

    def get_keyword(name: str, spark_type: str = "variant") -> Column:
        return F.try_variant_get(schema, f"$.{name}", spark_type)

    def member_path(name: Column) -> Column:
        return F.concat(path, F.lit("."), name)

    def format_violation(name: str, json_path: Column) -> Column:
        return F.concat(F.lit(f"{name}:"), json_path)

    number = F.when(value_type == "number", value.try_cast("double"))
    text = F.when(value_type == "string", value.try_cast("string"))
    items = value.try_cast("array<variant>")
    members = value.try_cast("map<string,variant>")
    properties = get_keyword("properties", "map<string,variant>")
    allowed_types = F.coalesce(
        get_keyword("type", "array<string>"), F.array(get_keyword("type", "string"))
    )
    actual_types = F.array(
        value_type, F.when(number == F.rint(number), "integer").otherwise(value_type)
    )
    enum_values = F.transform(
        get_keyword("enum", "array<variant>"), lambda x: F.to_json(x)
    )
    checks = {
        "type": ~F.arrays_overlap(actual_types, allowed_types),
        "enum": ~F.array_contains(enum_values, F.to_json(value)),
        "minimum": number < get_keyword("minimum", "double"),
        "maximum": number > get_keyword("maximum", "double"),
        "minLength": F.length(text) < get_keyword("minLength", "long"),
        "maxLength": F.length(text) > get_keyword("maxLength", "long"),
        "pattern": ~F.regexp_like(text, get_keyword("pattern", "string")),
        "minItems": F.array_size(items) < get_keyword("minItems", "long"),
        "maxItems": F.array_size(items) > get_keyword("maxItems", "long"),
    }
    missing_keys = F.array_except(
        get_keyword("required", "array<string>"), F.map_keys(members)
    )
    extra_keys = F.filter(F.map_keys(members), lambda name: properties[name].isNull())
    forbidden_keys = F.when(~get_keyword("additionalProperties", "boolean"), extra_keys)
    violations = _concat_arrays(
        F.array_compact(
            F.array(
                *(
                    F.when(failed, format_violation(name, path))
                    for name, failed in checks.items()
                )
            )
        ),
        F.transform(
            missing_keys, lambda name: format_violation("required", member_path(name))
        ),
        F.transform(
            forbidden_keys,
            lambda name: format_violation("additionalProperties", member_path(name)),
        ),
    )
    if depth == 0:
        return violations

    def build_child(
        child_value: Column, child_schema: Column, child_path: Column
    ) -> Column:
        return F.struct(
            child_value.alias("value"),
            child_schema.alias("schema"),
            child_path.alias("path"),
        )

    def member_to_child(entry: Column) -> Column:
        child_schema = F.coalesce(
            properties[entry["key"]], get_keyword("additionalProperties")
        )
        return build_child(entry["value"], child_schema, member_path(entry["key"]))

    def item_to_child(item: Column, index: Column) -> Column:
        return build_child(
            item, get_keyword("items"), F.concat(path, F.lit("["), index, F.lit("]"))
        )

    children = F.coalesce(
        F.transform(F.map_entries(members), member_to_child),
        F.transform(items, item_to_child),
    )
    child_violations = F.transform(
        children, lambda c: find_schema_violations(c.value, c.schema, depth - 1, c.path)
    )
    return _concat_arrays(violations, F.flatten(child_violations))

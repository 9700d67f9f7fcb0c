"""Convert tool-use chats to ordered, validated, canonical JSON events, without Python UDFs.

Each turn is exploded into a message, its tool calls, or a tool result. Calls and results are
hash-joined on call id. Events are then sorted topologically: turns stay in order, a result
immediately follows its call, and a call follows the results it depends on.

Linking and ordering use only identifiers; text is shuffled once, at the end. A conversation is
never collected into a single row or task, so it can be of any length.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import once
from skyledger.functions.variants import json_member, with_json_object
from skyledger.llm.balanced import (
    salted_left_join,
    deduplicate_by_identity,
    with_exclusive_prefix_sum,
)
from skyledger.llm.json_schema import schema_depth, find_schema_violations
from skyledger.scratch import materialize

CALL_SCHEMA = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)

_MAX_TURN = 2**63 - 1
_BUCKET_TURN_BITS = 12


def _topological_sort(calls: Column) -> Column:
    """Sort one turn's calls with Kahn's algorithm into ``ready`` (sorted) and ``stuck`` (blocked).

    Each iteration moves the calls with no pending dependency to ``ready``, preserving input order.
    Calls that are in a cycle, or depend on one, remain in ``stuck``.
    """

    def release_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(
                call["depends_on"], state["stuck"]["id"]
            ).eqNullSafe(True)

        ready = F.concat(
            state["ready"], F.filter(state["stuck"], lambda call: ~is_blocked(call))
        )
        return F.struct(
            ready.alias("ready"), F.filter(state["stuck"], is_blocked).alias("stuck")
        )

    initial_state = F.struct(F.slice(calls, 1, 0).alias("ready"), calls.alias("stuck"))
    return F.aggregate(calls, initial_state, release_ready_calls)


def _explode_events(turns: DataFrame) -> DataFrame:
    """Return one row per event, with an ``identity`` that sorts by conversation, turn and step."""
    normalized = turns.select(
        *("conv_id", "turn", "role", "text", "tool_call_id"),
        F.coalesce(F.array_compact("tool_calls"), F.array()).alias("calls"),
    )
    ordered = normalized.select(
        "*",
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
        once(_topological_sort(F.col("calls"))).alias("order"),
    )
    steps = F.concat(F.array(F.lit(None)), "order.ready", "order.stuck")
    step = F.col("step")
    is_call = F.col("step") > 0
    is_result = F.col("role").eqNullSafe("tool")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn")
    kind = (
        F.when(is_call, "tool_call").when(is_result, "tool_result").otherwise("message")
    )
    call_id = F.when(is_call, F.col("call.id")).when(is_result, F.col("tool_call_id"))
    return (
        ordered.select("*", F.posexplode(steps).alias("step", "call"))
        .filter(is_call | is_result | (F.size("calls") == 0) | (F.length("text") > 0))
        .select(
            F.struct("conv_id", turn, "content", step).alias("identity"),
            *("turn", "role", kind.alias("kind")),
            F.when(~is_call, F.col("text")).alias("text"),
            call_id.alias("call_id"),
            *("call.name", "call.arguments"),
            F.array_sort(F.array_distinct(F.array_compact("call.depends_on"))).alias(
                "depends_on"
            ),
            (step > F.size("order.ready")).alias("is_stuck"),
        )
    )


def _call_join_key(call_id: Column) -> Column:
    return F.when(
        call_id.isNotNull(), F.struct("identity.conv_id", call_id.alias("call_id"))
    )


def _collect_faults(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _calls_with_unmet_dependencies(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return calls that depend on a call id not defined in the same or an earlier turn."""
    deps = events.select("identity", F.explode("depends_on").alias("need"))
    deps = salted_left_join(
        deps.withColumn("link", _call_join_key(F.col("need"))),
        links,
        "link",
        "identity",
    )
    defined_at, required_at = (
        F.col(name).dropFields("step") for name in ("call.identity", "identity")
    )
    unmet = deps.filter(F.col("call").isNull() | (defined_at > required_at))
    return unmet.select("identity", F.lit(True).alias("is_premature")).distinct()


def _link_events(events: DataFrame) -> DataFrame:
    """Join calls to results, returning each event's ``link_faults``, ``tool`` and sort ``anchor``."""
    identity, kind = F.col("identity"), F.col("kind")
    is_call = kind == "tool_call"
    is_result = kind == "tool_result"
    metadata_cols = identity, kind, "name", "depends_on", "is_stuck"
    events = materialize(
        events.select(
            *metadata_cols, _call_join_key(F.col("call_id")).alias("link")
        ).distinct()
    )
    keyed_events = events.filter(F.col("link").isNotNull())
    first_call = F.min(F.struct(identity, "name")).alias("call")
    calls = keyed_events.filter(is_call).groupBy("link").agg(first_call)
    results = (
        keyed_events.filter(is_result)
        .groupBy("link")
        .agg(F.min(identity).alias("result"))
    )
    links = materialize(calls.join(results.hint("shuffle_hash"), "link", "left"))

    is_matched_result = is_result & identity.eqNullSafe(F.col("result"))
    faults = {
        "missing_id": is_call & F.col("link").isNull(),
        "duplicate_id": is_call & (identity != F.col("call.identity")),
        "unanswered": (identity == F.col("call.identity")) & F.col("result").isNull(),
        "unknown_dependency": F.col("is_premature"),
        "cyclic_dependency": F.col("is_stuck"),
        "orphan_result": is_result & F.col("call").isNull(),
        "duplicate_result": is_result & (identity != F.col("result")),
    }
    return (
        salted_left_join(events, links, "link", spread_by="identity")
        .join(_calls_with_unmet_dependencies(events, links), "identity", "left")
        .select(
            identity,
            F.when(is_matched_result, F.col("call.identity"))
            .otherwise(identity)
            .alias("anchor"),
            F.when(is_result, F.col("call.name"))
            .otherwise(F.col("name"))
            .alias("tool"),
            _collect_faults(faults).alias("link_faults"),
        )
    )


def _assign_positions(linked_events: DataFrame) -> DataFrame:
    """Add each event's ``position``, bucketing by turn range, or by content hash for null turns."""
    turn = F.col("anchor.turn")
    hash_bucket = F.when(
        turn == _MAX_TURN, F.shiftright("anchor.content", 64 - _BUCKET_TURN_BITS)
    )
    bucket = F.struct(F.shiftright(turn, _BUCKET_TURN_BITS), hash_bucket)
    order = ["anchor", F.col("anchor") != F.col("identity")]
    linked_events = materialize(linked_events)
    return with_exclusive_prefix_sum(
        linked_events, "position", F.lit(1), "anchor.conv_id", bucket, order
    )


def _validate_arguments(events: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Add the ``parsed`` arguments and their ``argument_faults``."""
    depth = max(map(schema_depth, tools.values()), default=0)
    tool_schemas = F.parse_json(F.lit(json.dumps(tools))).cast("map<string,variant>")
    catalog = events.sparkSession.range(1).select(
        F.explode(tool_schemas).alias("name", "schema")
    )
    faults = (
        F.when(F.col("kind") != "tool_call", F.array())
        .when(F.col("schema").isNull(), F.lit(["unknown_tool"]))
        .when(F.col("parsed").isNull(), F.lit(["bad_json"]))
        .otherwise(find_schema_violations(F.col("parsed"), F.col("schema"), depth))
    )
    return (
        with_json_object(events, "parsed", F.col("arguments"))
        .withColumn("parsed", once(json_member("parsed")))
        .join(F.broadcast(catalog), "name", "left")
        .withColumn("argument_faults", faults)
    )


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per event with its ``position`` in the conversation, ``faults`` and ``json``.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of
    ``CALL_SCHEMA``) and, for the role 'tool', ``tool_call_id``. ``tools`` maps each tool name to
    its JSON Schema. The output JSON has sorted keys at every depth, no whitespace and no top-level
    null fields.

    Invalid events are flagged, never dropped. A call id belongs to the first call that uses it in
    the conversation, and is matched to the first result, even one logged before the call. Later
    ones are flagged ``duplicate_id`` or ``duplicate_result``. A call can also be flagged for
    ``missing_id``, ``unanswered``, ``unknown_tool``, ``bad_json`` (preserved as ``raw_arguments``),
    schema violations, ``unknown_dependency`` or ``cyclic_dependency``; a cyclic dependency moves it
    to the end of its turn. A result without a call is an ``orphan_result``. Unmatched results are
    not reordered.

    Duplicate rows are removed. Ties on ``turn`` are broken by a hash, and null turns sort last. A
    null ``conv_id`` is treated as a regular conversation, and a null role or text is omitted from
    the JSON. A turn with only tool calls produces no message event. Other columns are ignored.
    """
    events = _explode_events(turns)
    rows = deduplicate_by_identity(events, F.col("identity"))
    rows = (
        rows.join(_assign_positions(_link_events(events)), "identity")
        .drop("identity")
        .select("*", "row.*")
    )
    json_fields = {
        "arguments": F.col("parsed"),
        "call_id": F.col("call_id"),
        "content": F.col("text"),
        "depends_on": F.when(F.size("depends_on") > 0, F.col("depends_on")),
        "name": F.col("tool"),
        "raw_arguments": F.when(F.col("parsed").isNull(), F.col("arguments")),
        "role": F.col("role"),
        "type": F.col("kind"),
    }
    event = F.struct(*(value.alias(name) for name, value in json_fields.items()))
    return _validate_arguments(rows, tools).select(
        *("identity.conv_id", "position", "turn", "role", "kind", "call_id"),
        F.concat("link_faults", "argument_faults").alias("faults"),
        F.to_json(event, {"ignoreNullFields": "true"}).alias("json"),
    )

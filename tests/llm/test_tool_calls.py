"""Test tool call linking. All conversations and tools are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm.json_schema import schema_depth, find_schema_violations
from skyledger.llm.tool_calls import CALL_SCHEMA, link_tool_calls

TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    f"tool_calls array<{CALL_SCHEMA}>, tool_call_id string"
)
STOP_SCHEMA = {
    "type": "object",
    "properties": {"km": {"type": ["number", "null"], "minimum": 0}},
}
TRIP_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "maximum": 9},
        "mode": {"enum": ["rail", 1, None]},
        "stops": {"type": "array", "items": STOP_SCHEMA, "minItems": 1, "maxItems": 2},
        "notes": {"additionalProperties": {"type": "boolean"}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"trip": TRIP_SCHEMA, "any": {}}

EXPECTED_VALIDATION_ERRORS = {
    '{"city": "Bern", "days": 2.0, "mode": null, "stops": [{"km": null, "x": 1}]}': [],
    '{"city": "Bern", "mode": 1.0, "notes": {"a": true}}': [],
    '{"City": "Bern"}': ["required:$.city", "additionalProperties:$.City"],
    '{"city": 12, "days": "2", "mode": "1"}': [
        "type:$.city",
        "type:$.days",
        "enum:$.mode",
    ],
    '{"city": "b", "days": true}': [
        "minLength:$.city",
        "pattern:$.city",
        "type:$.days",
    ],
    '{"city": "Berlin", "days": 9.5}': [
        "maxLength:$.city",
        "type:$.days",
        "maximum:$.days",
    ],
    '{"city": null, "stops": []}': ["type:$.city", "minItems:$.stops"],
    '{"city": "Bern", "stops": [{}, {"km": -1}, null]}': [
        *("maxItems:$.stops", "minimum:$.stops[1].km", "type:$.stops[2]")
    ],
    '{"city": "Bern", "notes": {"a": 1}, "stops": "[]"}': [
        "type:$.notes.a",
        "type:$.stops",
    ],
}


def make_tool_call(call_id, *dependencies, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def make_tool_call_turn(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_text_turn(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def make_long_conversation(conv_id):
    """Yield turns spanning many buckets, with interdependent tool calls in random order."""
    rng = random.Random(1)
    for turn in range(0, 60_000, 500):
        call_ids = [f"{turn}.{n}" for n in range(5)]
        calls = [
            make_tool_call(call_id, *rng.sample(call_ids[:n], n // 2))
            for n, call_id in enumerate(call_ids)
        ]
        yield make_tool_call_turn(conv_id, turn, *rng.sample(calls, len(calls)))
        yield from (
            result(conv_id, rng.randrange(60_000), call_id) for call_id in call_ids
        )


NON_CANONICAL_JSON = (
    ' {"z": [1.50, {"b": null, "a": "\\u00e9\\n"}], "a": 0, "a": true} '
)
ROWS = [
    *[
        make_text_turn(1, 0, "plan"),
        result(1, 2, "b"),
        result(1, 3, "a"),
        make_text_turn(1, 4, "thanks"),
    ]
    * 2,
    make_tool_call_turn(
        1,
        1,
        make_tool_call("b", "a"),
        make_tool_call("a", arguments=NON_CANONICAL_JSON),
        text="on it",
    ),
    make_tool_call_turn(
        2,
        0,
        make_tool_call("x", "y"),
        make_tool_call("y", "x"),
        make_tool_call(None),
        make_tool_call("e", "later"),
        None,
    ),
    make_tool_call_turn(
        2,
        1,
        make_tool_call("later", "e", name="trip"),
        make_tool_call("e", name=None),
        make_tool_call("j", arguments="{} x"),
    ),
    *(
        result(2, turn, call_id)
        for turn, call_id in enumerate(["e", "e", "a", None], start=2)
    ),
    *(
        make_text_turn(None, None, "last"),
        make_text_turn(None, 5, None, None),
        make_text_turn(None, 7, "a"),
        make_text_turn(None, 7, "b"),
    ),
    make_text_turn(None, -1, "x" * 2_000_000),
    *make_long_conversation(3),
]


@pytest.fixture(scope="module")
def linked(frame):
    conflicting_columns = dict.fromkeys(
        ["position", "kind", "identity", "calls"], F.lit("x")
    )
    return link_tool_calls(
        frame(ROWS, TURNS_SCHEMA).withColumns(conflicting_columns), TOOL_SCHEMAS
    )


@pytest.fixture(scope="module")
def events(linked):
    rows = sorted(linked.collect(), key=lambda row: row.position)
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in (1, 2, 3, None)
    }


def test_orders_calls_after_dependencies_and_results_after_calls(events):
    assert [(row.kind, row.call_id, row.faults) for row in events[1]] == [
        *[("message", None, [])] * 2,
        *(
            (kind, call_id, [])
            for call_id in "ab"
            for kind in ("tool_call", "tool_result")
        ),
        ("message", None, []),
    ]


def test_json_is_canonical(events):
    assert events[1][2].json == (
        '{"arguments":{"a":true,"z":[1.5,{"a":"é\\n","b":null}]},'
        '"call_id":"a","name":"any","role":"assistant","type":"tool_call"}'
    )
    for row in sum(events.values(), []):
        options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
        assert row.json == json.dumps(json.loads(row.json), **options)


def test_reports_validation_errors_without_dropping_events(events):
    assert [(row.call_id, row.faults) for row in events[2]] == [
        (None, ["missing_id"]),
        ("e", ["unknown_dependency"]),
        ("e", []),
        ("x", ["unanswered", "cyclic_dependency"]),
        ("y", ["unanswered", "cyclic_dependency"]),
        ("e", ["duplicate_id", "unknown_tool"]),
        ("j", ["unanswered", "bad_json"]),
        ("later", ["unanswered", "required:$.city"]),
        ("e", ["duplicate_result"]),
        ("a", ["orphan_result"]),
        (None, ["orphan_result"]),
    ]
    assert json.loads(events[2][6].json)["raw_arguments"] == "{} x"


def test_long_conversation_is_topologically_sorted_without_gaps(events):
    assert [row.position for row in events[3]] == list(range(1200))
    completed_call_ids = set()
    turns = [row.turn for row in events[3][::2]]
    for call_event, result_event in zip(events[3][::2], events[3][1::2]):
        assert (call_event.kind, result_event.kind, result_event.call_id) == (
            "tool_call",
            "tool_result",
            call_event.call_id,
        )
        assert completed_call_ids.issuperset(
            json.loads(call_event.json).get("depends_on", [])
        )
        completed_call_ids.add(call_event.call_id)
    assert turns == sorted(turns)


def test_handles_nulls_ties_and_long_text(events):
    assert [row.turn for row in events[None]] == [-1, 5, 7, 7, None]
    assert len(json.loads(events[None][0].json)["content"]) == 2_000_000
    assert events[None][1].json == '{"type":"message"}'


def test_uses_no_python_udfs_and_handles_empty_input(frame, linked):
    assert not re.search("Python|Arrow|Pandas", linked._jdf.queryExecution().toString())
    assert link_tool_calls(frame([], TURNS_SCHEMA), {}).collect() == []


def test_validates_nested_arguments(frame):
    schema = F.parse_json(F.lit(json.dumps(TRIP_SCHEMA)))
    values = F.parse_json("arguments")
    arguments_df = frame(
        [(arguments,) for arguments in EXPECTED_VALIDATION_ERRORS], "arguments string"
    )
    violations_df = arguments_df.select(
        "arguments", find_schema_violations(values, schema, schema_depth(TRIP_SCHEMA))
    )
    assert dict(violations_df.collect()) == EXPECTED_VALIDATION_ERRORS


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        schema_depth({"items": {"oneOf": []}})

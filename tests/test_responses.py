"""Tests for logger JSON parsing. All response bodies, including malformed ones, are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json_limits import may_exceed_limits
from skyledger.functions.times import parse_logger_time
from skyledger.operators.logger_health import find_sequence_faults
from skyledger.operators.records import flatten_records
from skyledger.operators.responses import (
    validate_responses,
    most_recent_records,
    normalize_responses,
)
from tests.networks import INF, timestamp_at


def body(fields='[{"name":"RH"}]', time='"t"', no="1", vals="[5]", rest=""):
    record = f'{{"time":{time},"no":{no},"vals":{vals}}}'
    return f'{{"head":{{"fields":{fields}}},"data":[{record}{rest}]}}'


def make_nested_json(depth, inner="1"):
    return '[{"a":' * (depth // 2) + inner + "}]" * (depth // 2)


REJECTION_REASON_CASES = {
    body(rest="," + "7" * 1200): None,
    body(rest="," + make_nested_json(1100)): None,
    body(vals=f"[{make_nested_json(100_000)}]"): None,
    body(rest=',{"' + "k" * 60_000 + '":1}'): None,
    body(no="7" * 1200): "missing_key",
    body(rest=",0" + "7" * 1200): "bad_json",
    body(rest="," + make_nested_json(1100, "NaN")): "bad_json",
    body(rest="," + make_nested_json(1100, "[1}")): "bad_json",
    body(rest="," + make_nested_json(1100)) + " ok": "bad_json",
    body(rest="," + "[" * 1100): "bad_json",
    body(): None,
    f" \r\n{body()}\t": None,
    body(fields="[]", vals="[]"): None,
    body(no=str(2**63 - 1)): None,
    body(no=str(-(2**63))): None,
    body(rest=',7,{"no":"x"}'): None,
    body(no='"x","no":2'): None,
    '{"data":[],' + body()[1:]: None,
    None: "no_reply",
    "": "bad_json",
    "<html>401</html>": "bad_json",
    "null": "bad_json",
    f"[{body()}]": "bad_json",
    "\ufeff" + body(): "bad_json",
    body()[:-1]: "bad_json",
    body() + " ok": "bad_json",
    body() + "]": "bad_json",
    body() + ",1": "bad_json",
    body() + ",1] and more": "bad_json",
    body() + body(): "bad_json",
    body().replace('"', "'"): "bad_json",
    body(vals="[NaN]"): "bad_json",
    body(vals="[01]"): "bad_json",
    body(vals="[1,]"): "bad_json",
    body(vals='["a\nb"]'): "bad_json",
    '{"data":[]}': "no_record",
    body()[:-1] + ',"data":[ ]}': "no_record",
    "{}": "missing_key",
    '{"data":"[]"}': "missing_key",
    '{"data":{}}': "missing_key",
    body().replace("time", "Time"): "missing_key",
    body(time="5"): "missing_key",
    body(time="null"): "missing_key",
    body(no='"1"'): "missing_key",
    body(no="1.0"): "missing_key",
    body(no="1e0"): "missing_key",
    body(no="true"): "missing_key",
    body(no=str(2**63)): "missing_key",
    body(vals='"[1]"'): "missing_key",
    body(fields='{"name":"RH"}'): "missing_key",
    body(fields='[{"name":"RH"},{}]'): "missing_key",
    body(fields='[{"name":1}]'): "missing_key",
    body(fields='["RH"]'): "missing_key",
    body(fields="[null]"): "missing_key",
}


@pytest.fixture(scope="module")
def responses(frame):
    def make_responses(*bodies):
        return frame(
            [(n, 1, timestamp_at(n), 200, text) for n, text in enumerate(bodies)],
            schemas.RESPONSES_SCHEMA,
        )

    return make_responses


@pytest.fixture(scope="module")
def verdicts(responses):
    return dict(
        validate_responses(responses(*REJECTION_REASON_CASES))
        .select("body", "reason")
        .collect()
    )


@pytest.mark.parametrize(
    "text", REJECTION_REASON_CASES, ids=range(len(REJECTION_REASON_CASES))
)
def test_response_rejection_reason(text, verdicts):
    assert verdicts[text] == REJECTION_REASON_CASES[text]


def parse_named_values(responses, names, vals):
    fields = ",".join(f'{{"name":"{name}"}}' for name in names)
    df = flatten_records(normalize_responses(responses(body(f"[{fields}]", vals=vals))))
    return {
        row.name: (row.value_type, row.number_value, row.text_value)
        for row in df.collect()
    }


def test_json_types_are_preserved(responses):
    vals = r'[0.1, 1e999, "1", "\u00e9\"", false, null, [1], {"a": 1}]'
    assert parse_named_values(responses, "abcdefgh", vals) == {
        "a": ("number", 0.1, None),
        "b": ("number", INF, None),
        "c": ("string", None, "1"),
        "d": ("string", None, 'é"'),
        "e": ("boolean", None, "false"),
        "f": ("null", None, None),
        "g": ("array", None, None),
        "h": ("object", None, None),
    }


def test_flattened_numbers_round_to_nearest_double(responses):
    numbers = [
        "-0e0",
        "1e-400",
        "5e-324",
        "1.7976931348623157e308",
        "-1e999",
        "2e23",
        "100.00",
    ]
    numbers += [str(2**53 + 1), str(-(2**63)), "9" * 38, "9" * 39, f"0.{'0' * 37}1"]
    numbers += [
        f"-{7**n}.{3**n}{exponent}"
        for n in range(30)
        for exponent in ("", "e-9", "E+40")
    ]
    parsed = parse_named_values(responses, numbers, f"[{','.join(numbers)}]")
    assert {
        name: (value_type, number.hex())
        for name, (value_type, number, _) in parsed.items()
    } == {text: ("number", float(text).hex()) for text in numbers}


def test_flatten_casts_numbers_from_json_text_and_keeps_null_and_empty_values(spark):
    data_expr = """CASE WHEN id < 2 THEN map('a', parse_json('-1.5'), 'b', parse_json('""'), '', NULL)
                   WHEN id = 2 THEN map() END AS data"""
    key_exprs = (
        f"NULL AS `{name}`" for name in ("response_id", "station_id", "timestamp", "no")
    )
    df = flatten_records(spark.range(4).selectExpr(*key_exprs, data_expr))
    expected = [
        ("a", "number", -1.5, None),
        ("b", "string", None, ""),
        ("", None, None, None),
    ]
    actual = df.select("name", "value_type", "number_value", "text_value").collect()
    assert sorted(actual) == sorted(expected * 2)
    assert "try_cast(_json" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("names", "values"),
    [("abc", [1, 2]), ("a", [1, 2]), ("abaA", [1, 2, 3, 4]), ("aba", [1, 2])],
)
def test_names_and_values_are_zipped_by_position_keeping_last_duplicate(
    responses, names, values
):
    parsed = parse_named_values(responses, names, str(values))
    assert {name: number for name, (_, number, _) in parsed.items()} == dict(
        zip(names, values)
    )


def test_parses_only_valid_timestamps_in_strict_format(frame):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09T02:30:00.9999999": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        *(
            "2025-02-29T00:00:00",
            "2025-01-01T24:00:00",
            "2025-01-01T00:00:60",
            "2025-1-1T00:00:00",
        ),
        *(
            "2025-01-01 00:00:00",
            "2025-01-01T00:00:00Z",
            "2025-01-01T00:00:00\n",
            "not set",
            "",
        ),
    ]
    df = frame([(text,) for text in (*valid, *invalid)], "text string")
    parsed = dict(df.select("text", parse_logger_time(F.col("text"))).collect())
    assert parsed == valid | dict.fromkeys(invalid)


def test_extreme_record_numbers_do_not_overflow(responses):
    numbers = [2**63 - 1, 2**63 - 1, -(2**63), 2**63 - 1]
    faults_df = find_sequence_faults(
        responses(*(body(no=str(number)) for number in numbers))
    )
    assert [row.fault for row in sorted(faults_df.collect())] == [
        "repeat",
        "reset",
        "skip",
    ]


def test_values_exceeding_parser_limits_keep_their_type(responses):
    vals = f'[0.{"3" * 1200}, -{"9" * 1200}, {make_nested_json(1100)}, "{"5" * 1200}"]'
    assert parse_named_values(responses, "abcd", vals) == {
        "a": ("number", 1 / 3, None),
        "b": ("number", -INF, None),
        "c": ("array", None, None),
        "d": ("string", None, "5" * 1200),
    }


def test_bodies_within_parser_limits_are_not_flagged_for_rewrite(responses):
    df = responses(None, "", body(rest="," + "7" * 400)[:-1] + " " * 900, "[" * 1000)
    assert df.select(may_exceed_limits(F.col("body"))).collect() == [(False,)] * 4


def test_number_at_parser_limit_is_parsed_at_any_offset(responses):
    numbers = [
        "7" * 300,
        "7" * 1000,
        "7" * 1001,
        f"-{'7' * 400}.{'7' * 400}E+{'0' * 201}",
    ]
    paddings = ["é" * (size // 2) + "e" * (size % 2) for size in range(1000)]
    bodies = [
        body(vals=f'["{padding}",{number}]')
        for padding in paddings
        for number in numbers
    ]
    reason_counts_df = validate_responses(responses(*bodies)).groupBy("reason").count()
    assert reason_counts_df.collect() == [(None, len(bodies))]


def test_most_recent_records_are_deduplicated(responses):
    polls_df = responses(
        *(body(time='"2025-03-09T02:30:00"', no=str(n)) for n in (1, 3, 3, 2))
    )
    latest_df = most_recent_records(polls_df, n=2).select("no", "response_id")
    assert sorted(latest_df.collect()) == [(2, 3), (3, 2)]

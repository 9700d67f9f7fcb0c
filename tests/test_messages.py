"""Tests for parsing pushed station messages. All bodies, valid or corrupt, are synthetic."""

import sys
import time
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import parse_number
from skyledger.functions.readings import dewpoint
from skyledger.operators.messages import (
    conform_to_table,
    decode_payloads,
    parse_messages,
)
from skyledger.operators.tokens import find_token_faults
from skyledger.sensors import DEFAULT_DICTIONARY, READING_COLUMNS
from tests.comparison import same_value
from tests.networks import INF, NAN, START

# Maps each message body to its expected readings or rejection reason.
PARSE_CASES = {
    b"AirT_C=18.5,RH=97": {"temperature": 18.5, "humidity": 97.0},
    b"\t RH=5\r\n": {"humidity": 5.0},
    b"RH=1,RH=2": {"humidity": 2.0},
    b"RH=1, RH=2,rh=3,humidity=4": {"humidity": 1.0},
    b"RHT_C=1,xRH=2,Note=RH": {"rhtemp": 1.0},
    b"\xef\xbb\xbfRH=1": {},
    b"Station=roof": {},
    b"=5": {},
    b"=": {},
    b'Note=$1\\"\x00\n,RH=3': {"humidity": 3.0},
    b"RH=-7999": {"humidity": -7999.0},
    b"RH=1_000": {"humidity": 1000.0},
    b"RH=\xe2\x80\x83+.5E1\xc2\xa0,BattV=5.": {"humidity": 5.0, "batt_v": 5.0},
    b"RH=-nan": {"humidity": NAN},
    b"RH=1e999,BattV=-Infinity": {"humidity": INF, "batt_v": -INF},
    b"": "malformed_pair",
    b" \r\n": "malformed_pair",
    b"RH=1,": "malformed_pair",
    b"RH=1,junk=1=2": "malformed_pair",
    b'{"message":"test"}': "malformed_pair",
    b"AirT_C=18,5": "malformed_pair",
    b"oops,RH=x": "malformed_pair",
    b"RH=x,oops": "bad_number",
    b"RH=abc,RH=5": "bad_number",
    b"RH=": "bad_number",
    b"RH=12d": "bad_number",
    b"RH=0x1p3": "bad_number",
    b"RH=\x1c1": "bad_number",
    "RH=\u0663".encode(): "bad_number",
    "RH=\u0131nf".encode(): "bad_number",
    b"RH=1\xff": "bad_encoding",
    b"RH=1,Note=\xed\xa0\x80": "bad_encoding",
    b"RH=1,Note=\xc0\xaf": "bad_encoding",
}


@pytest.fixture(scope="module")
def messages(frame):
    def make_messages(*bodies, received_at=START):
        return frame(
            [(n, 1, received_at, body) for n, body in enumerate(bodies)],
            schemas.MESSAGES_SCHEMA,
        )

    return make_messages


@pytest.fixture(scope="module")
def parsed(messages):
    return {
        bytes(row.body): row for row in parse_messages(messages(*PARSE_CASES)).collect()
    }


@pytest.mark.parametrize("body", PARSE_CASES)
def test_message_is_fully_accepted_or_rejected(body, parsed):
    row, expected = parsed[body], PARSE_CASES[body]
    reason, readings = (expected, {}) if isinstance(expected, str) else (None, expected)
    assert row.reason == reason
    assert all(
        same_value(row[column], readings.get(column)) for column in READING_COLUMNS
    )


def test_every_key_maps_to_its_column(messages):
    body = ",".join(f"{key}={n}" for n, key in enumerate(DEFAULT_DICTIONARY))
    row = parse_messages(messages(body.encode())).select(*READING_COLUMNS).first()
    assert list(row) == list(range(len(READING_COLUMNS)))


def test_custom_dictionary_supports_new_columns_and_key_aliases(messages):
    dictionary = {"T(1)": "temperature", "T.2": "temperature", "Soil": "soil_temp"}
    parsed_df = parse_messages(
        messages(b"T(1)=1,T.2=2,Tx2=3,Soil=4,RH=wet"), dictionary
    )
    assert parsed_df.select("temperature", "soil_temp", "humidity").first() == (
        2.0,
        4.0,
        None,
    )


def test_large_message_is_fully_parsed(messages):
    padding = b"BattV=1,Note=" + b"x y " * 50_000 + b"," + b"RH=1," * 50_000
    parsed_df = parse_messages(messages(padding + b"RH=2", padding + b"RH=z")).orderBy(
        "payload_id"
    )
    assert parsed_df.select("humidity", "reason").collect() == [
        (2.0, None),
        (None, "bad_number"),
    ]


@pytest.mark.parametrize(
    "second", [datetime(2025, 3, 9, 2, 59, 59), datetime(1969, 12, 31, 23)]
)
def test_received_at_is_truncated_to_seconds(messages, second):
    row = parse_messages(
        messages(b"a=1", received_at=second.replace(microsecond=999_999))
    ).first()
    assert row.timestamp_utc == second


def test_whitespace_stripping_matches_python_strip(messages):
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    texts = [
        f"{char}a b{char}" for char in (*whitespace, "\0", "\u180e", "\u200b", "\ufeff")
    ]
    rows = (
        decode_payloads(messages(*map(str.encode, texts)))
        .orderBy("payload_id")
        .collect()
    )
    assert [row.text for row in rows] == [text.strip() for text in texts]


def parse_float_or_none(text):
    try:
        return float(text)
    except ValueError:
        return None


FLOAT_FRAGMENTS = [
    *"0179._eE+- \t\n\x1c\x85\u2003dfx",
    "12",
    "nan",
    "NaN",
    "inf",
    "INFINITY",
    "e400",
]
FLOAT_STRINGS = st.lists(st.sampled_from(FLOAT_FRAGMENTS), max_size=5).map("".join)


@settings(max_examples=8, deadline=None, database=None, phases=[Phase.generate])
@given(st.lists(FLOAT_STRINGS, min_size=300, max_size=300))
def test_number_parsing_matches_python_float(messages, texts):
    messages_df = messages(*(f"RH={text},end=".encode() for text in texts))
    raw_value = F.regexp_extract("text", "(?s)RH=(.*),", 1)
    rows = (
        parse_messages(messages_df)
        .select("payload_id", "humidity", parse_number(raw_value))
        .collect()
    )
    for payload_id, message_value, standalone_value in rows:
        expected = parse_float_or_none(texts[payload_id])
        assert same_value(message_value, expected) and same_value(
            standalone_value, expected
        ), texts[payload_id]


def test_dew_point(frame):
    expected = {
        1.0: -22.627881,
        6.112: 0.0,
        12.3: 10.034413,
        23.37: 20.000365,
        None: None,
    }
    invalid_pressures = [0.0, -1.0, 5e-324, NAN, INF, -INF]
    vp_df = frame([(vp,) for vp in (*expected, *invalid_pressures)], "vp double")
    for vp, celsius in vp_df.select("vp", F.round(dewpoint(F.col("vp")), 6)).collect():
        assert same_value(celsius, expected.get(vp, NAN))


def test_only_messages_that_need_a_missing_column_are_rejected(messages):
    parsed_df = parse_messages(messages(b"RH=1", b"WS_ms=nan,VP_mbar=1", b"WS_ms=x"))
    conformed_df = conform_to_table(
        parsed_df, ["timestamp_utc", "humidity", "vp"]
    ).orderBy("payload_id")
    assert conformed_df.select("reason", "missing_columns").collect() == [
        (None, None),
        ("unknown_column", "dewpoint_temp,wind_speed"),
        ("bad_number", None),
    ]


def test_token_faults(messages):
    faults = find_token_faults(
        messages(b"RH=1,RH=x,,a=1,BattV=1,BattV=2=3", b"", b"\xff")
    )
    assert sorted(faults.select("payload_id", "token_pos", "fault").collect()) == [
        (0, 0, "overridden"),
        (0, 1, "bad_number"),
        (0, 2, "malformed_pair"),
        (0, 3, "unknown_key"),
        (0, 5, "malformed_pair"),
        (1, 0, "malformed_pair"),
    ]


def test_duplicate_custom_dictionary_key_is_flagged_as_overridden(messages):
    faults = find_token_faults(
        messages(b"Soil=1,Soil=2"), {**DEFAULT_DICTIONARY, "Soil": "soil"}
    )
    assert faults.select("token", "fault").collect() == [("Soil=1", "overridden")]


def test_token_faults_avoid_quadratic_scan_on_many_distinct_tokens(frame):
    body = ",".join(["RH=1", *(f"k{n}=1" for n in range(200_000)), "RH=2"]).encode()
    fault_counts = (
        find_token_faults(frame([(1, 1, START, body)], schemas.MESSAGES_SCHEMA))
        .groupBy("fault")
        .count()
    )
    start_time = time.monotonic()
    assert dict(fault_counts.collect()) == {"overridden": 1, "unknown_key": 200_000}
    assert time.monotonic() - start_time < 60

"""Normalize valid JSON that exceeds the size limits of Spark's parser so that it can be parsed.

The parser allows at most 1,000 digits in a number, 1,000 levels of nesting and 50,000 characters
in a member name. JSON itself has no such limits.
"""

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds safely below the parser's limits. A number has up to three runs of digits.
_MAX_NUMBER_DIGITS = 300
_MAX_NESTING_DEPTH = 200
_MAX_NAME_LENGTH = 40_000

# At this step and window size, any number over 1,000 digits fully covers a probe window.
_NUMERIC_PROBE_STEP = 900
_NUMERIC_PROBE_BYTES = 100

_TOKEN_PATTERN = re.compile(
    r'(?P<text>"[^"\\]*(?:\\.[^"\\]*)*"?)(?P<colon>[ \t\r\n]*:)?'
    r"|(?P<number>[-0-9][-+.eE0-9]*)|(?P<opening>[\[{])|(?P<closing>[]}])|.",
    re.DOTALL,
)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_strict(text: str):
    return json.loads(text, parse_int=float, parse_constant=_reject_constant)


def _shorten_token(token: re.Match) -> str:
    if token["number"] and len(token[0]) > _MAX_NUMBER_DIGITS:
        return f"{_parse_strict(token[0]):.17e}".replace("inf", "1e999")
    if token["colon"] and len(token["text"]) > _MAX_NAME_LENGTH:
        name = _parse_strict(token["text"]).encode(errors="surrogatepass")
        return f'"sha256:{hashlib.sha256(name).hexdigest()}":'
    return token[0]


def _normalize_json(text: str) -> str | None:
    """Rewrite JSON to fit the limits, validating in bounded-depth layers to support any depth."""
    layers, open_offsets = [[]], []
    try:
        for token in _TOKEN_PATTERN.finditer(text):
            if token["opening"]:
                open_offsets.append(token.start())
                if len(open_offsets) % _MAX_NESTING_DEPTH == 0:
                    layers.append([])
            layers[-1].append(_shorten_token(token))
            if token["closing"] and open_offsets:
                if len(open_offsets) % _MAX_NESTING_DEPTH == 0:
                    _parse_strict("".join(layers.pop()))
                    nested_text = (
                        text[open_offsets[-1] : token.end()] if len(layers) == 1 else ""
                    )
                    layers[-1].append(json.dumps([nested_text]))
                open_offsets.pop()
    except ValueError:
        return None
    return None if open_offsets else "".join(layers[0])


def _has_long_numeric_run(text: Column) -> Column:
    def is_numeric_window(offset: Column) -> Column:
        window = F.substring(text.cast("binary"), offset, _NUMERIC_PROBE_BYTES).cast(
            "string"
        )
        return window.rlike(rf"\A[-+.eE0-9]{{{_NUMERIC_PROBE_BYTES}}}")

    offsets = F.sequence(F.lit(1), F.octet_length(text) + 1, F.lit(_NUMERIC_PROBE_STEP))
    return F.exists(offsets, is_numeric_window)


def may_exceed_limits(text: Column) -> Column:
    """Check whether ``text`` fails to parse and is large enough for a size limit to be the cause.

    Scanning the full text costs as much as parsing it, so each scan is guarded by a cheap check
    with no false negatives. For example, each nesting level requires two brackets.
    """
    size = F.octet_length(text)
    depth_threshold = 4 * _MAX_NESTING_DEPTH
    is_deep = (size > 2 * depth_threshold) & (
        F.regexp_count(text, F.lit(r"[\[{]")) > depth_threshold
    )
    has_long_number = _has_long_numeric_run(text) & text.rlike(
        rf"\d{{{_MAX_NUMBER_DIGITS}}}"
    )
    is_large = (size > _MAX_NAME_LENGTH) | is_deep | has_long_number
    return F.when(
        (size > 3 * _MAX_NUMBER_DIGITS) & is_large, F.try_parse_json(text).isNull()
    ).otherwise(False)


def normalize_to_limits(text: Column) -> Column:
    """Normalize ``text`` where :func:`may_exceed_limits` is true. Only those values reach the UDF.

    A long number becomes the nearest double, and a long member name becomes its SHA-256. A value
    nested 200 levels deep becomes an array containing its raw text. Invalid JSON stays invalid.
    """

    @F.arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [raw_json and _normalize_json(raw_json) for raw_json in texts.to_pylist()],
            pa.string(),
        )

    return F.coalesce(normalize_batch(F.when(may_exceed_limits(text), text)), text)

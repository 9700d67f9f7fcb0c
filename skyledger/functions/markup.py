"""Extract image sources from HTML using Spark's built-in string functions."""

from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Elements other than script whose content is parsed as text, even if it looks like markup.
_TEXT_ELEMENTS = "style|title|textarea|xmp|iframe|noembed|noframes"

# Start tags that break out of foreign content (inline SVG or MathML).
_HTML_ONLY = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing"
    "|menu|meta|nobr|ol|p|pre|ruby|s|small|span|strike|strong|sub|sup|table|tt|u|ul|var"
)

# Max svg/math nesting matched by the regex; a counter handles the rest. Does not affect results.
_MAX_PATTERN_DEPTH = 4

_WHITESPACE = r"\t\n\f\r "
_NAME_END = rf"[{_WHITESPACE}/>]"
_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_WHITESPACE}>]*+)"""
_ATTRIBUTE = rf"[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+(?:[{_WHITESPACE}]*+=[{_WHITESPACE}]*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[{_WHITESPACE}/]++|{_ATTRIBUTE})*+"
_BEFORE_SRC = rf"(?:[{_WHITESPACE}/]++|(?!src[{_WHITESPACE}/>=]){_ATTRIBUTE})*+"

_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_TEXT_ELEMENT = (
    rf"({_TEXT_ELEMENTS})(?={_NAME_END}){_ATTRIBUTES}.*?(?=</\1{_NAME_END}|\z)"
)
_IMAGE = rf"img(?={_NAME_END}){_BEFORE_SRC}({_ATTRIBUTE}){_ATTRIBUTES}>"
_OTHER_TAG = rf"/?[a-z][^{_WHITESPACE}/>]*+{_ATTRIBUTES}"
_DECLARATION = r"[!?/][^>]*+"

# Between '<!--' and '-->', a script can contain a nested one whose end tag does not close it.
_SCRIPT_END = rf"</script{_NAME_END}"
_ESCAPED_TEXT = rf"(?!-->|{_SCRIPT_END})."
_INNER_SCRIPT = rf"<script{_NAME_END}(?:{_ESCAPED_TEXT})*+(?:{_SCRIPT_END})?+"
_ESCAPED = rf"<!(?=--)(?:{_INNER_SCRIPT}|{_ESCAPED_TEXT})*+"
_SCRIPT = (
    rf"script(?={_NAME_END}){_ATTRIBUTES}(?:[^<]++|{_ESCAPED}|(?!{_SCRIPT_END})<)*+"
)

_SELF_CLOSED = rf"[a-z][^{_WHITESPACE}/>]*+(?:[{_WHITESPACE}/]*+{_ATTRIBUTE})*+[{_WHITESPACE}/]++(?<=/)>"
_STYLE = rf"style(?={_NAME_END}){_ATTRIBUTES}.*?(?=</style{_NAME_END}|\z)"
_CDATA = r"!\[CDATA\[.*?(?:]]>|\z)"
_FOREIGN_START = rf"(?=(?:svg|math){_NAME_END})(?!{_SELF_CLOSED})"
_FOREIGN_END = rf"<(?=/(?:svg|math){_NAME_END}){_OTHER_TAG}"


def _foreign_content_pattern(*nested_patterns: str) -> str:
    """Build a regex for svg or math content, up to where HTML resumes. Any tag may self-close."""
    other_tag = f"(?!{_FOREIGN_START})(?:{_OTHER_TAG}|)"
    alternatives = "|".join(
        [_SELF_CLOSED, _COMMENT, _CDATA, _SCRIPT, _STYLE, *nested_patterns, other_tag]
    )
    return (
        rf"(?:[^<]++|<(?!(?:/svg|/math|{_HTML_ONLY}){_NAME_END})(?:{alternatives}))*+"
    )


def _foreign_element_pattern(depth: int) -> str:
    """Build a regex for an svg or math element with at most ``depth`` levels of nesting."""
    nested_patterns = (
        [f"{_foreign_element_pattern(depth - 1)}(?:{_FOREIGN_END})?+"]
        if depth > 1
        else []
    )
    return f"{_FOREIGN_START}{_OTHER_TAG}{_foreign_content_pattern(*nested_patterns)}(?!<{_FOREIGN_START})"


# Each markup construct is consumed whole, so nothing inside it is mistaken for an image. Only an
# img tag captures group 2. Possessive quantifiers keep the scan linear on malformed pages.
_MARKUP = (
    f"(?is)<(?:{_COMMENT}|{_SCRIPT}|{_TEXT_ELEMENT}|{_IMAGE}|{_foreign_element_pattern(_MAX_PATTERN_DEPTH)}"
    f"|(?!{_FOREIGN_START}){_OTHER_TAG}|{_DECLARATION})"
)

# Matches everything before the first element nested deeper than _MAX_PATTERN_DEPTH.
_BEFORE_DEEP_ELEMENT = rf"(?is)\A(?:[^<]++|{_MARKUP}|<(?!{_FOREIGN_START}))*+"

# Matches svg/math start and end tags, and the content between them, which never starts with '<'.
_FOREIGN_PART = rf"(?is)\G(?:<{_FOREIGN_START}{_OTHER_TAG}|{_FOREIGN_END}|{_foreign_content_pattern()})"

_SRC_VALUE = rf"""(?is)\Asrc[{_WHITESPACE}]*+=?+[{_WHITESPACE}]*+(["']?+)(.*)\1\z"""

# Matches an entity or the text between entities. In an attribute, a name followed by '=' instead of
# ';' is not an entity, as in '?a=1&copy=2'. Including the '=' in the token makes the lookup miss.
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}*+[;=]?|[^&]++"

# HTML decodes numeric references to C1 control characters as Windows-1252.
_C1_CONTROLS = bytes(range(0x80, 0xA0))
_C1_CONTROLS_AS_CP1252 = "".join(
    bytes([b]).decode("cp1252", "ignore") or chr(b) for b in _C1_CONTROLS
)

_BYTE_ORDER_MARK = 0xFEFF
_REPLACEMENT_CHARACTER = 0xFFFD


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity like '&#233;' or '&#xE9;', using the replacement character if invalid."""
    digits = F.regexp_extract(entity, r"&#[xX]?+0*+(\w{1,7});?\z", 1)
    decimal = F.when(entity.ilike("&#x%"), F.conv(digits, 16, 10)).otherwise(digits)
    code_point = decimal.try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    code_point = F.when(is_valid, code_point).otherwise(_REPLACEMENT_CHARACTER)
    utf32 = F.format_string(f"{_BYTE_ORDER_MARK:08X}%08X", code_point)
    character = F.decode(F.unhex(utf32), "UTF-32")
    return F.translate(
        character, _C1_CONTROLS.decode("latin-1"), _C1_CONTROLS_AS_CP1252
    )


def named_entities(spark: SparkSession) -> Column:
    """Return the HTML named entity map as a scalar subquery; a literal would bloat query plans."""
    # Spark map lookups are linear scans, so put the entity that is most common in URLs first.
    entries = list({"amp;": "&", **html5}.items())
    table = pa.table(
        {"entities": pa.array([entries], pa.map_(pa.string(), pa.string()))}
    )
    return spark.createDataFrame(table).scalar()


def decode_entities(value: Column, entities: Column) -> Column:
    """Decode HTML entities in an attribute value, using the :func:`named_entities` map column."""

    def decode_token(token: Column) -> Column:
        character = F.when(token.rlike(r"\A&#."), _decode_numeric_entity(token)).when(
            token.startswith("&"), entities[F.substr(token, F.lit(2))]
        )
        return F.coalesce(character, token)

    tokens = F.regexp_extract_all(value, F.lit(_ENTITY_OR_TEXT), 0)
    decoded = F.array_join(F.transform(tokens, decode_token), "")
    return F.when(value.contains("&"), decoded).otherwise(value)


def _foreign_element_length(html: Column) -> Column:
    """Return the length of the svg or math element that starts ``html``, at any nesting depth."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.startswith("</"), -1)
            .when(token.startswith("<"), 1)
            .otherwise(0)
        )
        depth = acc["depth"] + depth_delta
        length = acc["length"] + F.length(token)
        is_closed = (acc["depth"] == 0) & (acc["length"] > 0)
        next_state = F.struct(depth.alias("depth"), length.alias("length"))
        return F.when(is_closed, acc).otherwise(next_state)

    tokens = F.regexp_extract_all(html, F.lit(_FOREIGN_PART), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"))
    return F.aggregate(tokens, initial_state, consume_token)["length"]


def _strip_deep_elements(html: Column) -> Column:
    """Remove svg and math elements that are nested too deeply for the regex.

    No images are lost, because an img tag would terminate the element.
    """

    def strip_next(acc: Column, _: Column) -> Column:
        def strip_after(prefix: Column) -> Column:
            suffix = F.substr(acc["rest"], F.length(prefix) + 1)
            remainder = F.substr(suffix, _foreign_element_length(suffix) + 1)
            return F.struct(
                F.concat(acc["kept"], prefix).alias("kept"), remainder.alias("rest")
            )

        next_state = F.transform(
            F.array(F.regexp_extract(acc["rest"], _BEFORE_DEEP_ELEMENT, 0)), strip_after
        )[0]
        return F.when(acc["rest"] == "", acc).otherwise(next_state)

    max_iterations = (
        F.regexp_count(html, F.lit("(?i)<(?:svg|math)")) / (_MAX_PATTERN_DEPTH + 1)
    ).cast("int")
    iterations = F.array_repeat(F.lit(0), max_iterations)
    initial_state = F.struct(F.lit("").alias("kept"), html.alias("rest"))
    return F.aggregate(
        iterations,
        initial_state,
        strip_next,
        lambda acc: F.concat(acc["kept"], acc["rest"]),
    )


def extract_image_sources(html: Column, entities: Column) -> Column:
    """Extract the first ``src`` of each ``img`` tag, decoded but untrimmed, in document order."""
    stripped_html = _strip_deep_elements(html)
    attributes = F.array_remove(
        F.regexp_extract_all(stripped_html, F.lit(_MARKUP), 2), ""
    )
    values = F.transform(
        attributes, lambda attribute: F.regexp_extract(attribute, _SRC_VALUE, 2)
    )
    return F.transform(values, lambda value: decode_entities(value, entities))

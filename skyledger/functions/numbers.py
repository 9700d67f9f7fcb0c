"""Parse numeric strings in the format written by data loggers.

Spark's cast differs from this grammar in both directions: it accepts ``12d`` and ``0x1p3``, and
rejects ``1_000``, ``-nan`` and non-ASCII whitespace padding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?+)?+|\.{_DIGITS})(?:[eE][+-]?+{_DIGITS})?+"

NUMBER_PATTERN = rf"{_SPACE}*+[+-]?+(?:{_DECIMAL}|(?i:nan|inf(?:inity)?+)){_SPACE}*+"


def is_number(text: Column) -> Column:
    """Check for a decimal, ``nan``, ``inf`` or ``infinity``, with optional sign and padding."""
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def normalize_for_cast(numeric_text: Column) -> Column:
    """Strip padding, underscores and NaN signs from valid numbers so that Spark can cast them."""
    return F.regexp_replace(numeric_text, rf"[_{_SPACE}]|[+-](?=[nN])", "")


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is not a number. Overflow gives infinity."""
    return F.when(is_number(text), normalize_for_cast(text).try_cast("double"))

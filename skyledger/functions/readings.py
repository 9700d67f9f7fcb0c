"""Validity checks and formulas for sensor readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.sensors import ERROR_SENTINEL

# Coefficients of the Magnus formula for saturation vapour pressure over water (Bolton 1980).
_MAGNUS_MBAR = 6.112
_MAGNUS_SLOPE = 17.67
_MAGNUS_CELSIUS = 243.5


def is_usable(name: str) -> Column:
    """Check that the reading is finite and not the logger's error sentinel; null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return (F.abs(name) < math.inf) & (F.col(name) != ERROR_SENTINEL)


def usable_reading(name: str) -> Column:
    """Return the reading, replacing unusable values with null so that aggregates ignore them."""
    return F.when(is_usable(name), F.col(name))


def is_positive(name: str) -> Column:
    """Check that the reading is finite and greater than zero."""
    return (F.col(name) > 0) & (F.col(name) < math.inf)


def is_non_negative(name: str) -> Column:
    """Check that the reading is finite and at least zero."""
    return (F.col(name) >= 0) & (F.col(name) < math.inf)


def saturation_pressure_mbar(celsius: Column) -> Column:
    """Compute the saturation vapour pressure at the given air temperature."""
    return _MAGNUS_MBAR * F.exp(
        F.try_divide(_MAGNUS_SLOPE * celsius, celsius + _MAGNUS_CELSIUS)
    )


def dewpoint(vapour_mbar: Column) -> Column:
    """Compute the dew point in Celsius: null for a null vapour pressure, NaN for an invalid one."""
    log_ratio = F.ln(vapour_mbar / _MAGNUS_MBAR)
    celsius = F.when(log_ratio == _MAGNUS_SLOPE, math.inf).otherwise(
        _MAGNUS_CELSIUS * log_ratio / (_MAGNUS_SLOPE - log_ratio)
    )
    return F.when(vapour_mbar.isNotNull(), F.coalesce(celsius, F.lit(math.nan)))


def exceeds(difference: Column, threshold: float) -> Column:
    """Check whether a difference of readings exceeds ``threshold``, ignoring rounding error."""
    return F.round(difference, 6) > threshold

"""Convert raw strings and numbers to measures (finite doubles or null)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, ltrim, nanvl, pmod, try_subtract, when
from pyspark.sql.types import StringType

from cellgauge.functions.columns import column

# Valid range of signal strengths reported by a handset, in dBm.
MIN_SIGNAL = -140
MAX_SIGNAL = -30

_DECIMAL_CHARACTERS = "-0123456789. +eE"


def parse_measure(text: Column) -> Column:
    """Parse a finite ASCII decimal (optional sign, exponent and space padding), or return null.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    has_only_decimal_chars = ltrim(text, lit(_DECIMAL_CHARACTERS)) == ""
    number = when(has_only_decimal_chars, text).try_cast("double")
    # The remainder is NaN only on overflow; a comparison would evaluate the cast twice.
    return nanvl(number % math.inf, lit(None))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Supports predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def to_finite_double(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = number.cast("double")
    return when(is_finite(number), number)


def measure(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column of ``df`` to a finite double or null."""
    is_string = isinstance(df.schema[name].dataType, StringType)
    return parse_measure(column(name)) if is_string else to_finite_double(column(name))


def is_plausible_signal(signal: Column) -> Column:
    """Check that a signal is in range, rejecting handset placeholder values such as 0 and 99."""
    return signal.between(MIN_SIGNAL, MAX_SIGNAL)


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step`` using integer arithmetic."""
    floored = floor(number)
    return try_subtract(floored, pmod(floored, lit(step)))

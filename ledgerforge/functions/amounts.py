"""Amount parsing, truncation and tax arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerforge.functions.text import strip_controls
from ledgerforge.params import DEFAULT_TAX_RATE

# Decimal number syntax of the export platform: sign, digits with at most one point,
# optional exponent and an optional float/double suffix.  Group 1 is the number
# without its suffix.
NUMBER_PATTERN = r"^([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?\z"

# Doubles in [-2^63, 2^63) convert to a 64-bit integer without overflow.
_LONG_LOW = -9.223372036854775808e18
_LONG_HIGH = 9.223372036854775808e18


def parse_amount(text: Column) -> Column:
    """Parse amount text into a double, or NULL when the syntax is not accepted.

    Characters U+0000 to U+0020 are stripped from both ends first.  Accepted are
    decimal numbers with an optional exponent and ``d``/``f`` suffix, ``NaN`` and
    signed ``Infinity``.  A decimal comma, ``inf``, ``nan``, ``-`` and ``''`` are rejected.
    """
    s = strip_controls(text)
    # One regex run: the number part, or '' (which casts to NULL) when the text is no number.
    number = F.regexp_extract(s, NUMBER_PATTERN, 1).try_cast("double")
    return (
        F.when(number.isNotNull(), number)
        .when(s == F.lit("NaN"), F.lit(float("nan")))
        .when(s.isin("Infinity", "+Infinity"), F.lit(float("inf")))
        .when(s == F.lit("-Infinity"), F.lit(float("-inf")))
    )


def whole_units(amount: Column, exact: bool = False) -> Column:
    """Truncate toward zero to a 64-bit integer; NaN, infinite or out-of-range give NULL.

    ``exact=True`` is for decimal input, which truncates without passing through a
    double; otherwise the amount is read as a double.
    """
    if exact:
        return amount.try_cast("bigint")
    x = amount.cast("double")
    return F.when((x >= F.lit(_LONG_LOW)) & (x < F.lit(_LONG_HIGH)), x.try_cast("bigint"))


def add_tax(net: Column, rate: Decimal = DEFAULT_TAX_RATE) -> Column:
    """Gross from net: ``net * (1 + rate)`` in exact decimals, rounded half away from zero."""
    factor = F.lit(Decimal(1) + Decimal(rate))
    return F.round(net * factor, 0).try_cast("decimal(18,2)")


def remove_tax(gross: Column, rate: Decimal = DEFAULT_TAX_RATE) -> Column:
    """Net from gross: ``gross / (1 + rate)``, rounded half away from zero to whole units."""
    factor = F.lit(Decimal(1) + Decimal(rate))
    return F.round(gross / factor, 0).try_cast("decimal(18,2)")

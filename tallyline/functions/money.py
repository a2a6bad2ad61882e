"""Exact arithmetic on monetary amounts with 20 decimal places.

``sum`` preserves the full scale, but Spark's scalar operators do not: ``a - b`` and ``a * n``
reduce the scale to fit a precision of 38, and ``-a`` and ``abs(a)`` keep only 34 digits. Scalar
arithmetic therefore uses *units*: the unscaled integer value, where one unit is 10^-20.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 20)
UNITS = DecimalType(38, 0)

# JSON numbers without an exponent that cannot overflow MONEY, regardless of rounding.
VALID_MONEY_PATTERN = r"-?(?:0|[1-9]\d{0,16})(?:\.\d+)?"


def zero() -> Column:
    """Return a zero literal of type ``MONEY``."""
    return F.lit(0).cast(MONEY)


def parse_money(text: Column) -> Column:
    """Parse a JSON number string, rounding half away from zero. Return null on overflow.

    Extreme exponents are handled before casting, because a cast would expand ``1e-999999999``
    digit by digit and would reject ``0e99``.
    """
    amount = text.try_cast(MONEY)
    exponent = F.substring_index(F.upper(text), "E", -1).try_cast("double")
    max_exponent = F.length(text) + MONEY.precision
    return (
        F.when(~text.contains("E") & ~text.contains("e"), amount)
        .when((exponent < -max_exponent) | text.rlike("^-?[0.]+[eE]"), zero())
        .when(exponent <= max_exponent, amount)
    )


def money_text(amount: Column) -> Column:
    """Format as the shortest plain string with at least one decimal place: ``75.0``, ``-0.125``."""
    return F.regexp_replace(_to_full_scale_string(amount), r"(?<!\.)0+$", "")


def to_units(amount: Column) -> Column:
    """Convert an amount to its unscaled integer value, in units of 10^-20."""
    return F.replace(_to_full_scale_string(amount), F.lit("."), F.lit("")).cast(UNITS)


def from_units(units: Column) -> Column:
    """Convert an unscaled value back to an amount. This is the inverse of :func:`to_units`."""
    return F.concat(units.cast("string"), F.lit(f"E-{MONEY.scale}")).cast(MONEY)


def abs_difference(left_units: Column, right_units: Column) -> Column:
    """Return the absolute difference of two unscaled values, exact to all 38 digits."""
    return F.greatest(left_units - right_units, right_units - left_units)


def exact_difference(left: Column, right: Column) -> Column:
    """Compute ``left - right``, preserving all 20 decimal places."""
    return from_units(to_units(left) - to_units(right))


def exact_multiple(amount: Column, multiplier: Column) -> Column:
    """Multiply ``amount`` by an integer ``multiplier``, preserving all 20 decimal places."""
    return from_units(to_units(amount) * multiplier)


def _to_full_scale_string(amount: Column) -> Column:
    # Unlike cast, try_cast never falls back to scientific notation when ANSI mode is off.
    return amount.cast(MONEY).try_cast("string")

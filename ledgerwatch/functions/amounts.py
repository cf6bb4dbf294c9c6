"""Exact decimal arithmetic on token amounts.

Amounts use the full 38-digit precision of a Spark decimal, where ``+``, ``-``, ``*`` and ``/``
silently reduce the scale. ``sum`` and casts from strings are exact, so these helpers rely on them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    replace,
    split,
    translate,
    when,
    zeroifnull,
)

from ledgerwatch.schemas import AMOUNT_TYPE, PRECISE_AMOUNT_TYPE

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
ZERO_PATTERN = r"^[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?\z"

# Exponents are clamped to this magnitude. Much smaller ones already round to zero or overflow.
MAX_EXPONENT = 1e9


def is_zero_text(text: Column) -> Column:
    """Check whether a decimal string is exactly zero, not just small enough to round to zero."""
    return text.rlike(ZERO_PATTERN)


def parse_decimal(text: Column, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Parse a decimal string, rounding once (HALF_UP). Return null if invalid or out of range."""
    # Handle extreme exponents as doubles, since a decimal cast would expand all their zeros.
    magnitude = F.abs(when(text.rlike(DECIMAL_PATTERN), text).try_cast("double"))
    return (
        when(magnitude < 1e-30, "0").when(magnitude < 1e39, text).try_cast(decimal_type)
    )


def shift_decimal_point(text_col: str, places_col: str) -> Column:
    """Return ``text_col / 10^places_col`` as an exact string in scientific notation."""
    parts = split(translate(text_col, "e", "E"), "E")
    exponent = zeroifnull(get(parts, 1).cast("double")) - col(places_col).cast("double")
    clamped_exponent = greatest(least(exponent, lit(MAX_EXPONENT)), lit(-MAX_EXPONENT))
    return concat(parts[0], lit("E"), clamped_exponent.cast("bigint").cast("string"))


def to_plain_decimal_string(text: Column) -> Column:
    """Convert to plain notation (``12500000E-6`` to ``12.5``) unless that would lose precision."""
    is_convertible = text.rlike(r"^-?[0-9]+E(?:0|-[0-9]|-1[0-8])\z")
    plain_text = (
        when(is_convertible, text).try_cast(PRECISE_AMOUNT_TYPE).try_cast("string")
    )
    return coalesce(
        regexp_replace(plain_text, r"\.0*\z|(\.[0-9]*[1-9])0+\z", "$1"), text
    )


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0).cast(AMOUNT_TYPE))


def negate_exact(amount: Column) -> Column:
    """Return ``-amount``. Spark's negation keeps 34 digits, so large amounts go through strings."""
    negated_text = replace(concat(lit("-"), amount.cast("string")), lit("--"))
    return when(F.abs(amount.cast("double")) < 1e25, -amount).otherwise(
        negated_text.cast(AMOUNT_TYPE)
    )


def is_above(amount: Column, threshold: Column) -> Column:
    """Check whether a decimal amount strictly exceeds a double threshold, at full precision."""
    approx_amount = amount.cast("double")
    return when(
        approx_amount == threshold, amount > threshold.try_cast(AMOUNT_TYPE)
    ).otherwise(approx_amount > threshold)


def is_at_least_percent(amount: Column, total: Column, percent: int) -> Column:
    """Check ``100 * amount >= percent * total`` for non-negative amounts.

    Integer and fractional parts are handled separately to avoid losing precision.
    """
    integer_diff = floor(amount) * 100 - floor(total) * percent
    fractional_diff = (total % 1) * percent - (amount % 1) * 100
    return integer_diff >= ceil(fractional_diff)

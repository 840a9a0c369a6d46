"""Exact arithmetic on token amounts.

A ``decimal(38,18)`` holds one amount but can overflow on a sum, and Spark drops the last decimal
place on subtraction. An *exact amount* is a ``struct<whole, fraction>``: an integer part and a
fractional part in ``[0, 1)``. These structs compare and sort in numeric order, and their sums are
independent of row order.

Decimal division and modulo cost ten times as much as a floor, so they are avoided where possible.
"""

from decimal import Decimal

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, pmod, struct

_INTEGER_TYPE = "decimal(38,0)"
_FRACTION_TYPE = "decimal(18,18)"
# The widest type of scale 18 from which Spark can subtract its floor without reducing the scale,
# and the operand types whose sums and products with a fraction have that precision.
_ROOMY = "decimal(36,18)"
_SUMMAND = "decimal(26,18)"
_FACTOR = "decimal(17,0)"

_AmountParts = tuple[Column, Column]


def _to_struct(whole: Column, fraction: Column) -> Column:
    return struct(
        whole.cast(_INTEGER_TYPE).alias("whole"),
        fraction.cast(_FRACTION_TYPE).alias("fraction"),
    )


def _split_amount(amount: Column) -> _AmountParts:
    narrowed = amount.try_cast(_ROOMY)
    fraction = coalesce(narrowed - floor(narrowed), pmod(amount, lit(Decimal(1))))
    return floor(amount), fraction


def _apply_carry(whole: Column, fraction: Column) -> _AmountParts:
    carry = floor(fraction)
    return whole + carry, fraction - carry


def _sum_parts(whole: Column, fraction: Column) -> _AmountParts:
    zero = lit(0)
    return _apply_carry(
        coalesce(F.sum(whole), zero), coalesce(F.sum(fraction.cast(_SUMMAND)), zero)
    )


def of(amount: Column) -> Column:
    """Convert a decimal with a scale of at most 18 to an exact amount."""
    return _to_struct(*_split_amount(amount))


def literal(value: Row) -> Column:
    """Convert a collected exact amount to a literal column."""
    return _to_struct(lit(value.whole), lit(value.fraction))


def sum_amounts(value: Column) -> Column:
    """Sum the exact amounts in a group, returning 0 if there are none."""
    return _to_struct(*_sum_parts(value["whole"], value["fraction"]))


def total(amount: Column) -> Column:
    """Return the exact sum of a group's ``decimal(38,18)`` amounts, or 0 if there are none."""
    return _to_struct(*_sum_parts(*_split_amount(amount)))


def sum_as_double(amount: Column) -> Column:
    """Sum a group's non-negative amounts exactly and return the result as a double."""
    whole, fraction = _sum_parts(*_split_amount(amount))
    return whole.cast("double") + fraction.cast("double")


def subtract(left: Column, right: Column) -> Column:
    """Subtract one exact amount from another; the result may be negative."""
    return _to_struct(
        *_apply_carry(
            left["whole"] - right["whole"], left["fraction"] - right["fraction"]
        )
    )


def multiply(value: Column, multiplier: Column) -> Column:
    """Multiply an exact amount by an integer."""
    return _to_struct(
        *_apply_carry(
            value["whole"] * multiplier, value["fraction"] * multiplier.cast(_FACTOR)
        )
    )


def to_double(value: Column) -> Column:
    """Convert an exact amount to a double, preserving precision for negative values near zero."""
    borrow = (value["whole"] < 0).cast("int")
    return (value["whole"] + borrow).cast("double") + (value["fraction"] - borrow).cast(
        "double"
    )

"""Numerically safe arithmetic for features and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Small samples can hit a threshold exactly: one outlier day in ten has a z-score of 3.
# This margin keeps floating-point error from pushing such ties over the threshold.
_TIE_MARGIN = 1 + 1e-12


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))


def harmonic_mean(left: Column, right: Column) -> Column:
    """Return the harmonic mean of two rates, or 0 if both are 0."""
    return safe_divide(2 * left * right, left + right)


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer quotient of non-negative values, exact even beyond 2^53."""
    return call_function("div", numerator, lit(denominator))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    as_double = value.cast("double")
    return when(is_finite(as_double), as_double).otherwise(0.0)


def stable_stddev(value: Column | str, sample: bool = False) -> Column:
    """Return a group's standard deviation, which is exactly 0 if all values are equal.

    Merging partial aggregates can leave a tiny rounding error, and dividing by it would produce
    false outliers.
    """
    stddev = stddev_samp(value) if sample else stddev_pop(value)
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev)


def exceeds_z_threshold(deviation: Column, stddev: Column, threshold: float) -> Column:
    """Return whether ``stddev`` is positive and the z-score is strictly above ``threshold``."""
    exceeds = (stddev > 0) & (deviation > stddev * (threshold * _TIE_MARGIN))
    return coalesce(exceeds, lit(False))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` in a form that is numerically stable for any finite value."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))

"""Parse the block explorer's string fields into typed values without raising on malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    rpad,
    trim,
    when,
)

AMOUNT_TYPE = "decimal(38,18)"
SECONDS_PER_DAY = 86_400

_INTEGER_DIGITS = 20
_SCALE = 18


def parse_number(text: Column) -> Column:
    """Trim spaces and parse 1 to 11 ASCII digits as a bigint; return null for anything else."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[0-9]{1,11}\z"), trimmed.try_cast("bigint"))


def parse_number_or_zero(text: Column) -> Column:
    """Like :func:`parse_number`, but return 0 for invalid input."""
    return coalesce(parse_number(text), lit(0))


def normalise(text: Column | str) -> Column:
    """Trim and lowercase an address or a label; blank strings become null."""
    return nullif(lower(trim(text)), lit(""))


def _significant_digits(raw_value: Column) -> Column:
    return coalesce(regexp_extract(raw_value, r"\A *+0*+([0-9]*+) *+\z", 1), lit(""))


def amount_overflows(raw_value: Column, token_decimal: Column) -> Column:
    """Return whether the amount is at least 10^20 and therefore overflows ``AMOUNT_TYPE``."""
    max_digits = parse_number_or_zero(token_decimal) + _INTEGER_DIGITS
    # The cheap length check short-circuits the regex for nearly every row.
    may_overflow = octet_length(coalesce(raw_value, lit(""))) > max_digits
    return may_overflow & (octet_length(_significant_digits(raw_value)) > max_digits)


def parse_amount(raw_value: Column, token_decimal: Column) -> Column:
    """Return ``raw_value / 10^token_decimal`` truncated to 18 decimal places, or null on overflow.

    Raw values have up to 78 digits and Spark's decimal division loses precision, so the decimal
    point is shifted in the string instead. Invalid values and token decimals are treated as 0.
    """
    digits = _significant_digits(raw_value)
    integer_digits = octet_length(digits) - parse_number_or_zero(token_decimal)
    # Null signals overflow. Avoiding a conditional lets Spark parse each string only once.
    overflow_digits = lit(_INTEGER_DIGITS + 1)
    clamped_digits = nullif(
        greatest(least(integer_digits, overflow_digits), lit(-_SCALE)), overflow_digits
    )
    unscaled = rpad(digits, (clamped_digits + _SCALE).cast("int"), lit("0"))
    return concat(lit("0"), unscaled, lit(f"E-{_SCALE}")).try_cast(AMOUNT_TYPE)


def gas_spent(gas_used: Column, gas_limit: Column) -> Column:
    """Return the gas a transfer used, falling back to its gas limit if no usage is reported."""
    used = parse_number(gas_used)
    return when(used > 0, used).otherwise(parse_number_or_zero(gas_limit))


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))

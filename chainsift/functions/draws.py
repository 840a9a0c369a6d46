"""Deterministic pseudo-random column expressions.

Each value is a hash of its keys, so results are stable across task retries and repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SEED = 42

_MANTISSA = 2**53


def random_sort_key(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random bigint for sorting rows in random order."""
    return xxhash64(lit(seed), *keys)


def random_int(bound: Column | int, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return pmod(random_sort_key(seed, *keys), lit(bound))


def random_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return random_int(_MANTISSA, seed, *keys) / float(_MANTISSA)


def sample_distinct_ints(
    count: int, bound: Column, seed: int, *keys: Column | str
) -> Column:
    """Sample ``count`` distinct integers from ``[0, bound)``, or return all if there are fewer.

    ``bound`` must be positive. Floyd's algorithm makes every subset equally likely, at a cost
    independent of ``bound``.
    """

    def add_sample(sampled: Column, upper: Column) -> Column:
        candidate = random_int(upper + 1, seed, *keys, upper)
        next_value = when(array_contains(sampled, candidate), upper).otherwise(
            candidate
        )
        return array_append(sampled, next_value)

    empty_array = array().cast("array<bigint>")
    return when(bound <= count, sequence(lit(0).cast("bigint"), bound - 1)).otherwise(
        aggregate(sequence(bound - count, bound - 1), empty_array, add_sample)
    )

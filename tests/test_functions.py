"""Test parsing, exact decimal arithmetic and random sampling."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from chainsift.functions import exact, parsing
from chainsift.functions.draws import sample_distinct_ints
from chainsift.functions.numeric import softplus
from chainsift.functions.vectors import cosine_similarity
from chainsift.sources.tables import create_small_table
from tests.support import settings

MAX_DECIMAL = Decimal("99999999999999999999.999999999999999999")
MIN_POSITIVE_DECIMAL = Decimal("1e-18")


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_small_table(spark, rows, schema).select(expression).collect()
    ]


def as_fraction(value):
    assert 0 <= value.fraction < 1
    return Fraction(value.whole) + Fraction(value.fraction)


def test_parse_number_accepts_only_one_to_eleven_ascii_digits(spark):
    cases = {"7": 7, "  007 ": 7, "99999999999": 99_999_999_999}
    cases |= dict.fromkeys(
        ["", " ", None, "1" * 12, "-1", "+1", "1.0", "1e3", "1\n", "\t1", "١٢"]
    )
    actual = evaluate(
        spark, parsing.parse_number(col("t")), [[text] for text in cases], "t string"
    )
    assert actual == list(cases.values())


def test_parse_amount_scales_exactly_by_token_decimals(spark):
    cases = {
        ("820000000000", "10"): Decimal(82),
        ("1", "18"): MIN_POSITIVE_DECIMAL,
        ("19", "19"): MIN_POSITIVE_DECIMAL,
        ("9" * 38, "18"): MAX_DECIMAL,
        ("0" * 90 + "5", " 1 "): Decimal("0.5"),
        ("9" * 78, "77"): Decimal("9.999999999999999999"),
        ("5", "99999999999"): 0,
        ("12", None): Decimal(12),
        ("n/a", "18"): 0,
        ("1 2", "0"): 0,
        (None, None): 0,
        ("1" + "0" * 20, "0"): None,
        ("9" * 78, "18"): None,
    }
    amount = parsing.parse_amount(col("v"), col("d"))
    assert evaluate(spark, amount, list(cases), "v string, d string") == list(
        cases.values()
    )


def test_utc_day_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        days = evaluate(
            spark, parsing.utc_day(col("t")), [[86_399], [86_400]], "t bigint"
        )
    assert days == [date(1970, 1, 1), date(1970, 1, 2)]


@pytest.mark.parametrize("lossy", ["true", "false"])
def test_sums_stay_exact_beyond_38_digits(spark, lossy):
    amounts = [MAX_DECIMAL, MAX_DECIMAL, MIN_POSITIVE_DECIMAL, Decimal("0.5"), None]
    with settings(spark, {"spark.sql.decimalOperations.allowPrecisionLoss": lossy}):
        amounts_df = create_small_table(
            spark, [[amount] for amount in amounts], "a decimal(38,18)"
        )
        total = exact.total(col("a"))
        summed, tripled = amounts_df.agg(total, exact.multiply(total, lit(3))).first()
    expected = sum(Fraction(amount) for amount in amounts if amount)
    assert (as_fraction(summed), as_fraction(tripled)) == (expected, 3 * expected)


def test_subtraction_preserves_last_decimal_place(spark):
    just_below_max = Decimal("99999999999999999999.999999999999999998")
    rows = [
        (MAX_DECIMAL, just_below_max),
        (just_below_max, MAX_DECIMAL),
        (MAX_DECIMAL, MAX_DECIMAL),
        (Decimal("-1.25"), Decimal(1)),
    ]
    difference = exact.to_double(exact.subtract(exact.of(col("a")), exact.of(col("b"))))
    actual = evaluate(spark, difference, rows, "a decimal(38,18), b decimal(38,18)")
    assert actual == [1e-18, -1e-18, 0.0, -2.25]


def test_softplus_is_numerically_stable_for_extreme_inputs(spark):
    actual = evaluate(spark, softplus(col("x")), [[-50.0], [0.0], [1e6]], "x double")
    assert actual == pytest.approx([math.exp(-50), math.log(2), 1e6], rel=1e-12, abs=0)


def test_cosine_similarity_with_zero_vector_is_zero(spark):
    rows = [([1.0, 2.0], [-2.0, -4.0]), ([0.0, 0.0], [1.0, 1.0])]
    actual = evaluate(
        spark,
        cosine_similarity(col("a"), col("b")),
        rows,
        "a array<float>, b array<double>",
    )
    assert actual == pytest.approx([-1, 0])


def test_sample_distinct_ints_is_uniform_over_subsets(spark):
    population_size = lit(5).cast("bigint")
    samples_df = spark.range(5000).select(
        sample_distinct_ints(3, population_size, 1, "id"),
        sample_distinct_ints(9, population_size, 1, "id"),
    )
    subset_counts = Counter(frozenset(sample) for sample, _ in samples_df.collect())
    assert {len(subset) for subset in subset_counts} == {3}
    assert len(subset_counts) == 10
    assert all(400 < count < 600 for count in subset_counts.values())
    assert samples_df.first()[1] == [0, 1, 2, 3, 4]

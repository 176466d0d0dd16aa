"""Test money arithmetic against exact `Fraction` results."""

from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ratemill.functions import money
from ratemill.schemas import UNIT_PRICE, build_schema
from tests.builders import to_decimals, make_df
from tests.compare import rows

MAX_PRICE = "999999999999.999999"
PRICES = st.decimals(f"-{MAX_PRICE}", MAX_PRICE, places=6)
# Exact ties, near-ties that expose double rounding, and values on both sides of each magnitude limit.
EDGE_CASE_PRICES = to_decimals(
    *(
        "0",
        "0.000001",
        "3",
        "-7",
        "200",
        "200.0001",
        "199.9999",
        "200.0003",
        "-200",
        "-200.0001",
    ),
    *("200.01", "899999.999999", "900200", "999999999.999999", "1000000000", MAX_PRICE),
    *(
        "200000000000",
        "200000100000",
        "200000099999.999999",
        "200000100000.000001",
        f"-{MAX_PRICE}",
    ),
)


def round_fraction(value: Fraction, places: int, half_even: bool = False) -> Fraction:
    if half_even:
        return round(value, places)
    magnitude = Fraction(floor(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return magnitude if value >= 0 else -magnitude


def assert_percent_changes(spark, price_pairs, places, half_even):
    prices_df = make_df(
        spark,
        build_schema(new=UNIT_PRICE, old=UNIT_PRICE),
        [{"new": new, "old": old} for new, old in price_pairs],
    )
    price_diff = col("new") - col("old")
    pct_change = money.percent_of(price_diff, col("old"), places, half_even=half_even)
    for new, old, actual in prices_df.select("*", pct_change).collect():
        if old == 0:
            assert actual is None
        else:
            exact = 100 * (Fraction(new) / Fraction(old) - 1)
            assert Fraction(actual) == round_fraction(exact, places, half_even), (
                new,
                old,
            )


@pytest.mark.parametrize(
    ("places", "half_even"), [(2, False), (4, False), (4, True), (8, False)]
)
def test_percent_change_avoids_double_rounding(spark, places, half_even):
    assert_percent_changes(
        spark, product(EDGE_CASE_PRICES, EDGE_CASE_PRICES), places, half_even
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(PRICES, min_size=2, max_size=25), st.booleans())
def test_percent_change_is_exact_for_arbitrary_prices(spark, prices, half_even):
    assert_percent_changes(spark, product(prices, prices), 4, half_even)


def test_unit_price_rounds_half_up_and_is_null_on_overflow_or_invalid_nominal(spark):
    cases = [
        ("6.80", 10, "0.68"),
        ("1", 3, "0.333333"),
        ("0.0005", 1000, "0.000001"),
        ("-0.0005", 1000, "-0.000001"),
        ("99999999999999.9999", 100, MAX_PRICE),
        ("99999999999999.9999", 99, None),
        ("1000000000000", 1, None),
        ("5", 0, None),
        ("5", -1, None),
    ]
    rates = [{"rate": Decimal(rate), "nominal": nominal} for rate, nominal, _ in cases]
    result_df = make_df(spark, build_schema("rate", "nominal"), rates).select(
        money.unit_price_of(col("rate"), col("nominal"))
    )
    assert [row[0] for row in result_df.collect()] == to_decimals(
        *(price for *_, price in cases)
    )


def test_round_statistic_rounds_up_within_float_error_of_tie(spark):
    rounded_cols = (
        money.round_statistic(lit(x), 4) for x in (0.00014999999999999996, 0.000149)
    )
    assert rows(spark.range(1).select(*rounded_cols)) == [(0.0002, 0.0001)]

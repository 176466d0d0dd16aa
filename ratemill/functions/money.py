"""Exact decimal arithmetic for monetary values.

Spark rounds a decimal quotient to the scale of its result type, so rounding it again can give the
wrong result near a tie (double rounding). These expressions round once, from the exact quotient.
Division by zero returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    get,
    lit,
    rint,
    shiftright,
    signum,
    try_divide,
    when,
)

from ratemill.schemas import PERCENT, UNIT_PRICE, VALUE

# Below this limit, a double represents any unit price accurately to 6 decimal places.
_EXACT_DOUBLE_LIMIT = 1e9
_LONG_LIMIT = 9e18
# Maximum number of integer digits in one unit price expressed as a percentage of another.
_PERCENT_DIGITS = 21


def unit_price_of(rate: Column, nominal: Column) -> Column:
    """Return the price per unit, rounded half-up to 6 decimal places; null on overflow."""
    return when(nominal == 1, rate.try_cast(UNIT_PRICE)).when(
        nominal > 1, (rate / nominal).try_cast(UNIT_PRICE)
    )


def percent_of(
    part: Column, whole: Column, places: int, *, half_even: bool = False
) -> Column:
    """Return 100 * part / whole rounded to `places` (at most 8), for inputs with scale up to 6.

    Ties round away from zero unless `half_even` is set. Typical amounts use 64-bit integer
    division, which is many times faster than the decimal arithmetic that larger amounts require.
    """
    # Both paths truncate the quotient to `places` + 1 decimals; the final cast rounds the last one.
    precision_factor = Decimal(10 ** (places + 1))
    multiplier = 100 * int(precision_factor)
    result_type = (
        f"decimal({max(PERCENT.precision, _PERCENT_DIGITS + places)},{places})"
    )

    part_double = part.cast("double")
    whole_double = whole.cast("double")
    dividend = rint(part_double * 1e6).cast("long") * multiplier
    divisor = rint(whole_double * 1e6).cast("long")
    long_quotient = call_function("div", dividend, divisor)
    part_limit = min(_LONG_LIMIT / 1e6 / multiplier, _EXACT_DOUBLE_LIMIT)
    fits_in_long = (F.abs(part_double) < part_limit) & (
        F.abs(whole_double) < _EXACT_DOUBLE_LIMIT
    )

    scaled_part = part * multiplier
    decimal_quotient = (scaled_part - scaled_part % whole) / whole
    if half_even:
        long_quotient = _round_half_even(long_quotient, dividend, divisor)
        decimal_quotient = _round_half_even(decimal_quotient, scaled_part, whole)
    decimal_quotient = decimal_quotient.cast(
        f"decimal({_PERCENT_DIGITS + places + 1},0)"
    )
    return (
        when(whole_double == 0, None)
        .when(
            fits_in_long, (long_quotient * lit(1 / precision_factor)).cast(result_type)
        )
        .otherwise((decimal_quotient / lit(precision_factor)).cast(result_type))
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change between two unit prices, rounded half-up to 4 decimal places."""
    return percent_of(current - previous, previous, PERCENT.scale)


def percent_change_sql(current: str, previous: str) -> str:
    """Return `percent_change` as SQL, truncating the quotient to 5 decimals before rounding."""
    dividend = f"({current} - {previous}) * 10000000"
    divisor = f"nullif({previous}, 0)"
    quotient = f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS DECIMAL({_PERCENT_DIGITS + 5}, 0))"
    return f"CAST({quotient} * 0.00001 AS {PERCENT.simpleString()})"


def exact_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide (amount * unit price) by a positive unit price, rounding once to 4 decimal places.

    The evenly divisible part is divided exactly, and the remainder determines the rounding.
    """
    quantum = lit(Decimal("0.0001"))
    step = divisor * quantum
    remainder = dividend % step
    signed_quantum = when(remainder < 0, -quantum).otherwise(quantum)
    carry = when(F.abs(remainder) * 2 >= step, signed_quantum).otherwise(
        lit(Decimal("0.0000"))
    )
    return ((dividend - remainder) / divisor).cast(VALUE) + carry


def exact_product(amount: Column, unit_price: Column) -> Column:
    """Multiply an amount of up to 28 digits by a unit price, rounding once to 4 decimal places.

    The full product can exceed the maximum decimal precision, so the price is split into its
    integer and fractional parts.
    """
    fractional_part = (unit_price % 1).cast("decimal(6,6)")
    integer_part = (unit_price - fractional_part).cast("decimal(12,0)")
    return (
        (amount * integer_part).cast(VALUE) + F.round(amount * fractional_part, 4)
    ).cast(VALUE)


def midpoint(left: Column, right: Column) -> Column:
    """Return the exact mean of two decimals."""
    return (left + right) * lit(Decimal("0.5"))


def median_of_sorted(values: Column) -> Column:
    """Return the exact median of a sorted decimal array; Spark's `median` uses doubles."""
    size = F.size(values)
    return midpoint(
        get(values, shiftright(size - 1, 1)), get(values, shiftright(size, 1))
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double. Adding 0.0 normalizes negative zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def round_statistic(value: Column, places: int) -> Column:
    """Round a double half-up, first removing floating-point error that could affect a tie."""
    return F.round(F.round(value, places + 8), places)


def _round_half_even(quotient: Column, dividend: Column, divisor: Column) -> Column:
    """Round off a truncated quotient's last digit half-even; a nonzero remainder breaks the tie."""
    tie_breaker = signum(dividend % divisor) * signum(divisor) / 2
    return bround(quotient + tie_breaker.cast("decimal(1,1)"), -1)

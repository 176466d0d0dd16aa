"""Parsers for the string fields of a raw record. Each returns null for invalid input.

Values are validated with a regex because Spark's casts are more lenient than the feed format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    try_to_date,
    when,
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
MAX_CODE_LENGTH = 3

_INTEGER_PATTERN = r"\A\+?[0-9]++\z"
_MANTISSA_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,5}})?\z"
_ZERO_PATTERN = r"(?:0++\.?0*+|\.0++)"
_ROUNDS_TO_ZERO_PATTERN = rf"\A[+-]?(?:{_ZERO_PATTERN}[eE][+-]?|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5}})[0-9]++\z"
_DECIMAL_PARTS_PATTERN = r"\A([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?(.*)\z"
_DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def parse_short_code(text: Column) -> Column:
    """Parse a currency or numeric code of up to three characters, preserving case and zeros."""
    return when(length(text) <= MAX_CODE_LENGTH, text)


def parse_positive_integer(text: Column) -> Column:
    """Parse a positive integer; '+01' is valid but '1.0' is not."""
    number = text.try_cast("int")
    return when(text.rlike(_INTEGER_PATTERN) & (number > 0), number)


def normalize_decimal_string(text: Column) -> Column:
    """Validate a decimal string with an optional sign and exponent, and prepare it for casting.

    A cast would reject '0e99' and hang on a very long exponent. These cases are handled here:
    they become '0', or null if the value would overflow any decimal column.
    """
    return when(text.rlike(_ROUNDS_TO_ZERO_PATTERN), "0").when(
        text.rlike(_DECIMAL_PATTERN), text
    )


def truncate_decimal_string(decimal_str: Column, scale: int) -> Column:
    """Truncate `normalize_decimal_string` output to `scale` places where rounding could carry.

    Such a carry requires a run of nines, so any other value is returned unchanged.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(decimal_str, _DECIMAL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    point_position = length(integer_part) + coalesce(exponent.try_cast("int"), lit(0))
    digits = left(concat(integer_part, fraction), point_position + scale)
    truncated = concat(sign, lit("0"), digits, lit(f"e-{scale}"))
    exceeds_scale = length(integer_part) + length(fraction) > point_position + scale
    return (
        when(~decimal_str.contains("9999"), decimal_str)
        .when(exceeds_scale, truncated)
        .otherwise(decimal_str)
    )


def parse_day_month_year(text: Column) -> Column:
    """Parse a valid day.month.year date with a four-digit year and optional zero padding."""
    return when(text.rlike(_DAY_MONTH_YEAR_PATTERN), try_to_date(text, "d.M.yyyy"))

"""Sort orders and colours for reports and dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, asc, lit, when

# Currencies shown on the overview page, in display order.
HEADLINE_CURRENCIES = ("USD", "EUR", "RUB", "GBP", "CNY")

# Colours for positive, negative, and zero or null changes.
UP_COLOR = "#2ECC71"
DOWN_COLOR = "#E15554"
FLAT_COLOR = "#F2A93B"


def direction_color(change: Column) -> Column:
    """Return the display colour for a change, based on its sign."""
    return when(change > 0, UP_COLOR).when(change < 0, DOWN_COLOR).otherwise(FLAT_COLOR)


def position_in(codes: Sequence[str], code: Column) -> Column:
    """Return the 1-based position of `code` in `codes`, or 0 if it is not found."""
    return array_position(lit(list(codes)), code).cast("int")


def movers_sort_order() -> list[Column]:
    """Return the movers sort order: absolute change descending (nulls last), then currency code."""
    return [F.abs("pct_change").desc_nulls_last(), asc("currency_code")]

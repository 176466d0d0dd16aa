"""Rate comparisons across currencies within a feed, and across feeds."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from ratemill.functions.display import HEADLINE_CURRENCIES
from ratemill.operators.median import values_with_median
from ratemill.operators.skew import lookup_join

_FEED_DATE_KEY = ["feed_id", "rate_date"]


def cross_rates(
    facts: DataFrame, quote_codes: Sequence[str] = HEADLINE_CURRENCIES
) -> DataFrame:
    """Compute the price of one unit of each currency in each quote currency, per feed and date.

    Only positive rates are used. Join fan-out is limited to one row per quote code.
    """
    prices = facts.filter(col("rate_per_unit") > 0).select(
        *_FEED_DATE_KEY,
        "currency_code",
        col("rate_per_unit").cast("double").alias("price")
    )
    quotes = prices.filter(col("currency_code").isin(*quote_codes)).withColumnsRenamed(
        {"currency_code": "quote_code", "price": "quote_price"}
    )
    cross_rate = (col("price") / col("quote_price")).alias("cross_rate")
    return (
        prices.join(quotes, _FEED_DATE_KEY)
        .filter(col("currency_code") != col("quote_code"))
        .select(*_FEED_DATE_KEY, "currency_code", "quote_code", cross_rate)
    )


def pivot_rates(
    facts: DataFrame, codes: Sequence[str] = HEADLINE_CURRENCIES
) -> DataFrame:
    """Pivot unit prices to one row per feed and date, with a lowercase column for each of `codes`."""
    code = col("currency_code")
    price = col("rate_per_unit")
    pivot_columns = (
        F.max(when(code == name, price)).alias(name.lower()) for name in codes
    )
    return facts.filter(code.isin(*codes)).groupBy(*_FEED_DATE_KEY).agg(*pivot_columns)


def feed_consensus(
    facts: DataFrame, feeds: DataFrame, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Compute the median and range of rates across feeds, per home currency, currency and date.

    A feed is an outlier if its relative deviation from the median exceeds `tolerance`. Only positive
    rates are used, and a consensus requires at least two feeds.
    """
    market_key = ["home_currency", "currency_code", "rate_date"]
    price = col("rate_per_unit")
    median = col("median")
    home_currencies = feeds.select("feed_id", "home_currency").filter(
        isnotnull("home_currency")
    )
    quotes = lookup_join(
        facts.filter(price > 0), home_currencies, "feed_id", split_by=market_key[1:]
    )
    outlier_count = when(F.abs(price - median) > median * lit(tolerance), col("count"))
    return (
        values_with_median(quotes, market_key, "rate_per_unit")
        .groupBy(*market_key)
        .agg(
            F.sum("count").alias("feed_count"),
            F.max(median).cast("decimal(19,7)").alias("median_rate"),
            F.min(price).alias("low_rate"),
            F.max(price).alias("high_rate"),
            F.sum(outlier_count.otherwise(0)).alias("stray_feeds"),
        )
        .filter(col("feed_count") >= 2)
    )

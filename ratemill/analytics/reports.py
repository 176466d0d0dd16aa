"""Per-feed reports computed as of each feed's latest date.

The latest date is the maximum `rate_date` across all of the feed's facts. Only currencies with a
dimension row are reported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    col,
    desc,
    desc_nulls_first,
    first,
    isnotnull,
    lit,
    max_by,
    min_by,
    stddev_samp,
    when,
)

from ratemill.analytics.history import with_moving_average
from ratemill.functions.display import (
    HEADLINE_CURRENCIES,
    movers_sort_order,
    position_in,
)
from ratemill.functions.money import percent_of, round_statistic
from ratemill.operators.ranking import rank_by_change, top_per_group
from ratemill.operators.series import (
    series_window,
    has_change,
    latest_rows_per_series,
    recent_changes,
    with_change,
    with_feed_latest_date,
    within_days,
)
from ratemill.schemas import PERCENT, SERIES_KEY

_QUOTE_COLUMNS = [
    "feed_id",
    "place",
    "currency_code",
    "name_en",
    "rate_per_unit",
    "pct_change",
]


def get_headline_rates(
    facts: DataFrame, currencies: DataFrame, codes: Sequence[str] = HEADLINE_CURRENCIES
) -> DataFrame:
    """Return rate and change for `codes` on the latest date; `place` is the position in `codes`."""
    latest_dates = facts.groupBy("feed_id").agg(F.max("rate_date").alias("rate_date"))
    return (
        _get_latest_quotes(facts.filter(col("currency_code").isin(*codes)))
        .join(_select_currency_names(currencies), SERIES_KEY)
        .join(latest_dates, ["feed_id", "rate_date"])
        .withColumn("place", position_in(codes, col("currency_code")))
        .select(*_QUOTE_COLUMNS)
    )


def get_top_movers(
    facts: DataFrame, currencies: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` currencies by absolute change on the latest date."""
    # A series with no dimension row still counts toward the latest date, but its change is nulled.
    quotes = (
        _get_latest_quotes(facts)
        .join(
            _select_currency_names(currencies).withColumn("listed", lit(True)),
            SERIES_KEY,
            "left",
        )
        .withColumn("pct_change", when(col("listed"), col("pct_change")))
    )
    return rank_latest_movers(quotes, "feed_id", count).select(*_QUOTE_COLUMNS)


def rank_latest_movers(
    latest_quotes: DataFrame, group_col: str, count: int
) -> DataFrame:
    """Rank the top movers on each group's latest date, given the latest row of each series.

    Ordering by date first finds both the latest date and the movers in a single top-N pass.
    """
    top_quotes = top_per_group(
        latest_quotes, [group_col], [desc("rate_date"), *movers_sort_order()], count
    )
    return (
        top_quotes.withColumn(
            "latest_date", F.max("rate_date").over(Window.partitionBy(group_col))
        )
        .filter((col("rate_date") == col("latest_date")) & isnotnull("pct_change"))
        .drop("latest_date")
    )


def rank_by_volatility(
    facts: DataFrame,
    currencies: DataFrame,
    days: int = 30,
    min_observations: int = 5,
    count: int = 10,
) -> DataFrame:
    """Return the top `count` currencies by volatility over the last `days` days.

    Volatility is the sample standard deviation of daily changes, not annualised. It is null for a
    single observation; if `min_observations` allows such a currency, it sorts first for visibility.
    """
    volatility_col = f"volatility_{days}d"
    statistics = (
        recent_changes(facts, days)
        .filter(has_change())
        .groupBy(*SERIES_KEY)
        .agg(
            round_statistic(stddev_samp("pct_change"), PERCENT.scale).alias(
                volatility_col
            ),
            avg("pct_change").cast(PERCENT).alias("avg_daily_pct"),
            F.count("*").alias("observations"),
        )
        .filter(col("observations") >= min_observations)
        .join(_select_currency_names(currencies), SERIES_KEY)
    )
    sort_order = [desc_nulls_first(volatility_col), asc("currency_code")]
    return top_per_group(statistics, ["feed_id"], sort_order, count).select(
        "feed_id",
        "place",
        "currency_code",
        "name_en",
        volatility_col,
        "avg_daily_pct",
        "observations",
    )


def get_currency_trend(
    facts: DataFrame,
    currencies: DataFrame,
    code: str = "USD",
    span: int = 7,
    count: int = 60,
) -> DataFrame:
    """Return a currency's latest `count` rates with a moving average over `span` observations."""
    recent_rates = latest_rows_per_series(
        facts.filter(col("currency_code") == code), count + span - 1
    )
    return (
        with_moving_average(recent_rates, span)
        .filter(col("recency") <= count)
        .join(currencies, SERIES_KEY, "left_semi")
        .select("feed_id", "rate_date", "rate_per_unit", f"ma_{span}d")
    )


def compute_indexed_performance(
    facts: DataFrame,
    currencies: DataFrame,
    codes: Sequence[str] = HEADLINE_CURRENCIES,
    months: int = 12,
) -> DataFrame:
    """Rebase each series in `codes` to 100 at its first rate within the last `months` months."""
    selected_rates = with_feed_latest_date(
        facts.filter(col("currency_code").isin(*codes)), facts
    )
    indexed_value = percent_of(col("rate_per_unit"), col("base"), 2).alias(
        "indexed_value"
    )
    return (
        selected_rates.filter(col("rate_date") >= add_months("latest_date", -months))
        .withColumn("base", first("rate_per_unit").over(series_window()))
        .join(_select_currency_names(currencies), SERIES_KEY)
        .select(*SERIES_KEY, "name_en", "rate_date", "rate_per_unit", indexed_value)
    )


def rank_by_period_change(
    facts: DataFrame, currencies: DataFrame, days: int = 90
) -> DataFrame:
    """Rank all currencies by percent change from first to last rate over the last `days` days."""
    change_col = f"pct_change_{days}d"
    first_rate = col("first")
    last_rate = col("last")
    changes = (
        with_feed_latest_date(facts, facts)
        .filter(within_days(days))
        .groupBy(*SERIES_KEY)
        .agg(
            min_by("rate_per_unit", "rate_date").alias("first"),
            max_by("rate_per_unit", "rate_date").alias("last"),
        )
        .join(_select_currency_names(currencies), SERIES_KEY)
        .select(
            *SERIES_KEY,
            "name_en",
            percent_of(last_rate - first_rate, first_rate, 2).alias(change_col),
        )
    )
    return rank_by_change(changes, ["feed_id"], change_col).select(
        "feed_id", "place", "currency_code", "name_en", change_col
    )


def _get_latest_quotes(facts: DataFrame) -> DataFrame:
    """Return the latest row of each series with its day-over-day change."""
    return with_change(latest_rows_per_series(facts, 2)).filter(col("recency") == 1)


def _select_currency_names(currencies: DataFrame) -> DataFrame:
    return currencies.select(*SERIES_KEY, "name_en")

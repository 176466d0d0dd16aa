"""Time series metrics over the full history of each series, using only the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_samp,
    trunc,
    unix_date,
)

from ratemill.functions.display import movers_sort_order
from ratemill.functions.money import percent_change
from ratemill.operators.ranking import top_per_group
from ratemill.operators.series import (
    series_window,
    known_changes,
    with_change,
    with_feed_latest_date,
)
from ratemill.operators.skew import estimate_sort_partitions
from ratemill.schemas import FACT_KEY, MONEY, SERIES_KEY, UNIT_PRICE


def daily_change(facts: DataFrame) -> DataFrame:
    """Return every stored rate with its change, including currencies missing from the dimension."""
    return with_change(facts).select(
        "feed_id", "rate_date", "currency_code", "rate_per_unit", "pct_change"
    )


def with_moving_average(rates: DataFrame, span: int = 7) -> DataFrame:
    """Add `ma_<span>d`, the mean of the last `span` observations, and the observation count.

    The window is row-based, not date-based, and is partial for the first rows of a series.
    """
    window = series_window().rowsBetween(1 - span, 0)
    return rates.withColumns(
        {
            f"ma_{span}d": avg("rate_per_unit").over(window).cast(MONEY),
            "observations": F.count("*").over(window),
        }
    )


def rolling_volatility(
    facts: DataFrame, days: int = 30, min_observations: int = 5
) -> DataFrame:
    """Compute the sample standard deviation of changes over a trailing window of `days` days."""
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("rate_date"))
        .rangeBetween(-days, 0)
    )
    return (
        with_change(facts)
        .withColumn("change", col("pct_change").cast("double"))
        .select(
            *FACT_KEY,
            F.count("change").over(window).alias("observations"),
            stddev_samp("change").over(window).alias(f"volatility_{days}d"),
        )
        .filter(col("observations") >= min_observations)
    )


def movers_history(facts: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` movers for each feed and publication date.

    The data is repartitioned before both the per-series and the per-date sort, with the partition
    count scaled to the size of `facts`.
    """
    feed_date_key = ["feed_id", "rate_date"]
    num_partitions = estimate_sort_partitions(facts)
    changes = known_changes(facts.repartition(num_partitions, *SERIES_KEY)).repartition(
        num_partitions, *feed_date_key
    )
    top_movers = top_per_group(changes, feed_date_key, movers_sort_order(), count)
    return top_movers.select(*feed_date_key, "place", "currency_code", "pct_change")


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Compute monthly open, high, low, close, mean and close-to-close change for each series."""
    monthly_stats = facts.groupBy(
        *SERIES_KEY, trunc("rate_date", "month").alias("rate_month")
    ).agg(
        F.count("*").alias("observations"),
        min_by("rate_per_unit", "rate_date").alias("open_rate"),
        F.max("rate_per_unit").alias("high_rate"),
        F.min("rate_per_unit").alias("low_rate"),
        max_by("rate_per_unit", "rate_date").alias("close_rate"),
        avg("rate_per_unit").cast(UNIT_PRICE).alias("avg_rate"),
    )
    prev_close = lag("close_rate").over(
        Window.partitionBy(*SERIES_KEY).orderBy("rate_month")
    )
    return (
        monthly_stats.withColumn("previous", prev_close)
        .withColumn(
            "month_pct_change", percent_change(col("close_rate"), col("previous"))
        )
        .drop("previous")
    )


def rates_in_force(facts: DataFrame) -> DataFrame:
    """Forward-fill rates to every calendar day up to the feed's latest date, adding `age_days`."""
    last_day = coalesce(
        date_sub(lead("rate_date").over(series_window()), 1), "latest_date"
    )
    day_offsets = sequence(lit(0), datediff("last_day", "rate_date"))
    return (
        with_feed_latest_date(facts, facts)
        .withColumn("last_day", last_day)
        .withColumn("age_days", explode(day_offsets))
        .withColumn("calendar_date", date_add("rate_date", "age_days"))
        .select(*SERIES_KEY, "calendar_date", "rate_date", "rate_per_unit", "age_days")
    )

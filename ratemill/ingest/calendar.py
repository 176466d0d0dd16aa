"""Backfill calendar: resolve date windows, find pending days and report each day's load status."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    isnull,
    lit,
    sequence,
    unix_date,
    weekday,
    when,
)

from ratemill.ingest.parsing import FAILED_OUTCOMES
from ratemill.operators.skew import repartition_small_input
from ratemill.schemas import REQUEST_KEY

DEFAULT_YEARS = 2
DAYS_PER_YEAR = 365
DAY_STATUSES = ("present", "failed", "non_trading", "loaded")


def latest_requested_date(payloads: DataFrame) -> Column:
    """Return the latest requested date as a scalar subquery; an archive uses it as today's date."""
    return payloads.agg(F.max("requested_date")).scalar()


def resolve_backfill_windows(
    feeds: DataFrame,
    today: date | Column,
    *,
    start: date | None = None,
    end: date | None = None,
    years: int | None = None,
) -> DataFrame:
    """Return each feed's `window_start` and `window_end` (both inclusive) and `window_valid`.

    The end defaults to `today`, and the start to the configured number of 365-day years before the
    end. A window that starts after its end is invalid. If any of `start`, `end` or `years` is
    given, all three override the per-feed settings for every feed.
    """
    overrides = {"backfill_start": start, "backfill_end": end, "backfill_years": years}
    if any(value is not None for value in overrides.values()):
        feeds = feeds.withColumns(
            {name: lit(value) for name, value in overrides.items()}
        )
    lookback_days = (
        coalesce("backfill_years", lit(DEFAULT_YEARS)).cast("long") * DAYS_PER_YEAR
    )
    default_start = date_from_unix_date(
        (unix_date("window_end") - lookback_days).try_cast("int")
    )
    is_valid = col("window_start") <= col("window_end")
    return (
        feeds.withColumn("window_end", coalesce("backfill_end", lit(today)))
        .withColumn("window_start", coalesce("backfill_start", default_start))
        .select("feed_id", "window_start", "window_end")
        .withColumn("window_valid", coalesce(is_valid, lit(False)))
    )


def find_invalid_windows(windows: DataFrame) -> DataFrame:
    """Return the feeds with an invalid window, along with the resolved start and end dates."""
    return windows.filter(~col("window_valid")).drop("window_valid")


def build_calendar(windows: DataFrame, *, skip_weekends: bool = False) -> DataFrame:
    """Explode valid windows into one row per feed and `requested_date`, with `is_weekend`."""
    days = (
        repartition_small_input(windows.filter("window_valid"), "feed_id")
        .withColumn("requested_date", explode(sequence("window_start", "window_end")))
        .select(*REQUEST_KEY, (weekday("requested_date") >= 5).alias("is_weekend"))
    )
    return days.filter(~col("is_weekend")) if skip_weekends else days


def get_loaded_days(facts: DataFrame) -> DataFrame:
    """Return the distinct (feed, date) pairs in `facts`. Any stored row marks a day as loaded."""
    return facts.select("feed_id", col("rate_date").alias("requested_date")).distinct()


def get_pending_days(calendar: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """Return the calendar days that are not in `loaded_days`."""
    return calendar.select(*REQUEST_KEY).join(loaded_days, REQUEST_KEY, "left_anti")


def classify_days(
    calendar: DataFrame, loaded_days: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each calendar day's `status` (the first match in `DAY_STATUSES`) and `is_repeat`.

    `outcomes` has one classified payload per fetched day; a day without one counts as failed. A
    repeat is a loaded day whose payload only contains rates for other dates, so it stays pending.
    """
    outcome = col("outcome")
    status = (
        when(col("present"), "present")
        .when(outcome.isNull() | outcome.isin(*FAILED_OUTCOMES), "failed")
        .when(col("valid_records") == 0, "non_trading")
        .otherwise("loaded")
    )
    is_repeat = isnull("present") & outcome.eqNullSafe("repeat")
    return (
        calendar.join(loaded_days.withColumn("present", lit(True)), REQUEST_KEY, "left")
        .join(outcomes, REQUEST_KEY, "left")
        .select(*REQUEST_KEY, status.alias("status"), is_repeat.alias("is_repeat"))
    )


def count_days_by_status(
    windows: DataFrame, statuses: DataFrame, loaded_days: DataFrame
) -> DataFrame:
    """Count each feed's days by status and flag whether an export is due.

    `export_due` is true if the window is valid and a day was loaded or the feed had no prior facts.
    """
    count_exprs = {
        "days_scanned": count("*"),
        **{f"days_{name}": count_if(col("status") == name) for name in DAY_STATUSES},
        "days_repeated": count_if("is_repeat"),
    }
    day_counts = statuses.groupBy("feed_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    feeds_with_facts = loaded_days.select(
        "feed_id", lit(True).alias("had_facts")
    ).distinct()
    export_due = col("window_valid") & ((col("days_loaded") > 0) | isnull("had_facts"))
    return (
        windows.join(day_counts, "feed_id", "left")
        .join(feeds_with_facts, "feed_id", "left")
        .fillna(0, list(count_exprs))
        .select("feed_id", "window_valid", *count_exprs, export_due.alias("export_due"))
    )

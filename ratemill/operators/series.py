"""Time series operators.

A series has at most one row per day, so a window or array over one series is bounded by its date
range. A feed has no such bound, so feed-level operations use `operators.skew`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    datediff,
    desc,
    lag,
    least,
    lit,
    max_by,
    sort_array,
    struct,
)

from ratemill.functions.money import percent_change
from ratemill.operators.ranking import top_per_group
from ratemill.operators.skew import (
    collect_if_broadcastable,
    fits_broadcast,
    with_group_aggregate,
)
from ratemill.schemas import SERIES_KEY


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date, oldest first."""
    return Window.partitionBy(*SERIES_KEY).orderBy("rate_date")


def with_change(rates_df: DataFrame) -> DataFrame:
    """Add `prev_rate_per_unit` and `pct_change` from the series' previous row, across date gaps.

    Apply date filters after this step, or the first row in the range will have a null change.
    """
    return rates_df.withColumn(
        "prev_rate_per_unit", lag("rate_per_unit").over(series_window())
    ).withColumn(
        "pct_change", percent_change(col("rate_per_unit"), col("prev_rate_per_unit"))
    )


def known_changes(facts: DataFrame) -> DataFrame:
    """Return the key and `pct_change` of every fact with a non-null change."""
    changes_df = with_change(facts).select(
        *SERIES_KEY, "rate_date", "pct_change", "prev_rate_per_unit"
    )
    return changes_df.filter(has_change()).drop("prev_rate_per_unit")


def has_change() -> Column:
    """Return a predicate for a non-null `pct_change` that avoids the cost of computing it."""
    return col("prev_rate_per_unit") != 0


def latest_rows_per_series(rates_df: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` rows of each series, ranked by `recency` (1 is the latest)."""
    latest_df = top_per_group(rates_df, SERIES_KEY, [desc("rate_date")], n)
    return latest_df.withColumnRenamed("place", "recency")


def with_feed_latest_date(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `latest_date`, the feed's maximum `rate_date` in `facts`, to rows of that feed's series.

    If the per-feed dates are small enough to broadcast, `df` can be filtered before any shuffle.
    """
    latest_dates = collect_if_broadcastable(
        facts.groupBy("feed_id").agg(F.max("rate_date").alias("latest_date"))
    )
    if latest_dates is not None:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(latest_dates)), "feed_id"
        )
    return with_group_aggregate(
        df,
        facts,
        key=["feed_id"],
        split_by="currency_code",
        name="latest_date",
        partial=F.max("rate_date"),
        combine=F.max,
    )


def within_days(days: int) -> Column:
    """Return a predicate for rows at most `days` before `latest_date`; 30 days span 31 dates."""
    return datediff("latest_date", "rate_date") <= days


def recent_changes(facts: DataFrame, days: int) -> DataFrame:
    """Return the facts that satisfy `within_days`, with their change and `age` in days.

    Only the latest older row of each series is needed for the lag, so older rows are aggregated
    down to that one before the shuffle.
    """
    age = least(datediff("latest_date", "rate_date"), lit(days + 1)).alias("age")
    lookback_df = (
        with_feed_latest_date(facts, facts)
        .groupBy(*SERIES_KEY, age)
        .agg(
            F.max("rate_date").alias("rate_date"),
            max_by("rate_per_unit", "rate_date").alias("rate_per_unit"),
        )
    )
    return with_change(lookback_df).filter(col("age") <= days)


def prune_to_series(series_df: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each of `dfs` to the series in `series_df`, if a broadcast semi join is possible.

    This is only an optimisation: callers must produce the same result when nothing is pruned.
    """
    keys_df = series_df.select(*SERIES_KEY).distinct()
    if not fits_broadcast(keys_df):
        return list(dfs)
    return [df.join(broadcast(keys_df), SERIES_KEY, "left_semi") for df in dfs]


def collect_history(*cols: str | Column) -> Column:
    """Aggregate a series into an array of (rate_date, *cols) structs, oldest first."""
    return sort_array(collect_list(struct("rate_date", *cols)))

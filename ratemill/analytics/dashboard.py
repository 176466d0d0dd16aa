"""Datasets for the dashboard pages, computed for all saved selections at once.

A selection specifies a feed, currencies and a date range. `get_selected_series` applies all
selections to the serving view, and each page is derived from that result. Unlike the reports, the
pages are relative to the selection's own latest date, do not round, and reuse the serving view's
`pct_change`.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline_outer,
    lit,
    try_element_at,
    unix_date,
    when,
)

from ratemill.analytics.reports import rank_latest_movers
from ratemill.functions.display import HEADLINE_CURRENCIES, direction_color
from ratemill.functions.money import percent_of, ratio
from ratemill.operators.filters import filter_without_pushdown
from ratemill.operators.merge import latest_per_key
from ratemill.operators.ranking import with_row_number, rank_by_change
from ratemill.operators.series import collect_history
from ratemill.operators.skew import find_hot_keys, salted_join
from ratemill.schemas import SERIES_KEY

SELECTIONS_PER_LANE = 500

# Binary search step sizes, enough to cover any series of dates with four-digit years.
_BINARY_SEARCH_STEPS = tuple(2**power for power in reversed(range(22)))


def get_selected_series(
    serving: DataFrame, selections: DataFrame, currencies: DataFrame | None = None
) -> DataFrame:
    """Return one row per selection and matching currency, with `days`, `first_day` and `last_day`.

    Null or empty `codes` select all of the feed's currencies. Pass the `currencies` dimension to
    list them more cheaply than scanning `serving`. A null date leaves that end of the range open.

    Each series is collected into one row, so it is shuffled once however many selections use it,
    and each selection finds its date range by binary search. Selections of a hot series are salted
    across tasks, and unselected series are filtered out first. `pct_change` is optional for pages
    that do not display it.
    """
    join_fn = DataFrame.join
    if find_hot_keys(selections, ["feed_id"], SELECTIONS_PER_LANE):
        join_fn = partial(
            salted_join, split_by=["selection_id"], rows_per_lane=SELECTIONS_PER_LANE
        )
    series = (
        serving.select(*SERIES_KEY).distinct() if currencies is None else currencies
    )
    selection_series = _join_selections_to_series(
        selections, series.select(*SERIES_KEY), join_fn
    )
    value_columns = (
        name for name in ("rate_per_unit", "pct_change") if name in serving.columns
    )
    # A sort-merge join reuses the shuffle and sort that these rows need anyway.
    selected_keys = selection_series.select(*SERIES_KEY).distinct().hint("merge")
    histories = (
        serving.join(selected_keys, SERIES_KEY, "left_semi")
        .groupBy(*SERIES_KEY)
        .agg(
            first("name_en").alias("name_en"),
            collect_history(*value_columns).alias("days"),
        )
    )
    start_index = _count_leading_days(lambda date: date < col("start_date"))
    stop_index = _count_leading_days(lambda date: date <= coalesce("end_date", date))
    ranges = join_fn(selection_series, histories, SERIES_KEY).withColumns(
        {"start": start_index, "stop": stop_index}
    )
    start, stop = col("start"), col("stop")
    # The pages explode `days` with `inline_outer`: plain `inline` would push down a non-empty
    # filter that evaluates the slice a second time.
    return filter_without_pushdown(ranges, start < stop).select(
        "selection_id",
        "currency_code",
        "name_en",
        get("days", start).alias("first_day"),
        get("days", stop - 1).alias("last_day"),
        F.slice("days", start + 1, greatest(stop - start, lit(0))).alias("days"),
    )


def kpi_cards(
    selected: DataFrame, codes: Sequence[str] = HEADLINE_CURRENCIES
) -> DataFrame:
    """Return the latest rate, change and colour for each of `codes` in each selection."""
    return _select_last_days(selected.filter(col("currency_code").isin(*codes))).select(
        "selection_id",
        "currency_code",
        col("rate_date").alias("latest_date"),
        col("rate_per_unit").alias("latest_rate_per_unit"),
        col("pct_change").alias("latest_pct_change"),
        direction_color(col("pct_change")).alias("color"),
    )


def get_latest_values(selected: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's latest date, with the rate and change if unique on that date."""
    per_date = (
        _select_last_days(selected)
        .groupBy("selection_id", col("rate_date").alias("latest_date"))
        .agg(
            _unique_value_or_null("rate_per_unit").alias("latest_rate_per_unit"),
            _unique_value_or_null("pct_change").alias("latest_pct_change"),
        )
    )
    latest = latest_per_key(per_date, ["selection_id"], ["latest_date"])
    return (
        selections.select("selection_id")
        .join(latest, "selection_id", "left")
        .withColumn("color", direction_color(col("latest_pct_change")))
    )


def movers(selected: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` movers on each selection's latest date, with their display colour."""
    return rank_latest_movers(
        _select_last_days(selected), "selection_id", count
    ).select(
        "selection_id",
        "place",
        "currency_code",
        "name_en",
        "rate_date",
        "rate_per_unit",
        "pct_change",
        direction_color(col("pct_change")).alias("color"),
    )


def history(selected: DataFrame) -> DataFrame:
    """Return all selected rates and changes, numbered by date descending, then currency code."""
    # Row numbering reads its input twice; repartitioning first applies the selections only once.
    partition_key = ["selection_id", "currency_code"]
    daily_rates = selected.repartition(*partition_key).select(
        *partition_key, inline_outer("days")
    )
    sort_order = [desc("rate_date"), asc("currency_code")]
    week_bucket = -floor(unix_date("rate_date") / 7)
    return with_row_number(
        daily_rates, ["selection_id"], sort_order, band=week_bucket
    ).select(
        "selection_id",
        "place",
        "currency_code",
        "rate_date",
        "rate_per_unit",
        "pct_change",
    )


def indexed(selected: DataFrame) -> DataFrame:
    """Rebase each selected series to 100 at its first date in the range."""
    indexed_value = ratio(col("rate_per_unit"), col("first_day.rate_per_unit")) * 100
    return selected.select("*", inline_outer("days")).select(
        "selection_id",
        "currency_code",
        "rate_date",
        indexed_value.alias("indexed_value"),
    )


def period_change(selected: DataFrame) -> DataFrame:
    """Rank currencies by change from first to last selected rate, compared at 8 decimal places."""
    first_day = col("first_day")
    last_day = col("last_day")
    first_rate = first_day["rate_per_unit"]
    rate_diff = last_day["rate_per_unit"] - first_rate
    changes = selected.select(
        "selection_id",
        "currency_code",
        "name_en",
        first_day["rate_date"].alias("first_date"),
        last_day["rate_date"].alias("last_date"),
        (ratio(rate_diff, first_rate) * 100).alias("period_pct_change"),
        percent_of(rate_diff, first_rate, 8).alias("ranked_by"),
    )
    ranked = rank_by_change(changes, ["selection_id"], "ranked_by")
    return ranked.select("selection_id", "place", *changes.columns[1:-1])


def _join_selections_to_series(
    selections: DataFrame, series: DataFrame, join_fn: Callable
) -> DataFrame:
    """Return one row per selection and requested series."""
    selects_all = coalesce(array_size("codes"), lit(0)) == 0
    explicit_series = selections.withColumn(
        "currency_code", explode(array_distinct("codes"))
    )
    wildcard_series = join_fn(selections.filter(selects_all), series, ["feed_id"])
    return explicit_series.unionByName(wildcard_series).drop("codes")


def _count_leading_days(predicate: Callable[[Column], Column]) -> Column:
    """Binary search the sorted `days` to count leading entries whose date satisfies `predicate`."""

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step
        date = try_element_at("days", candidate)["rate_date"]
        return when(predicate(date), candidate).otherwise(count)

    return aggregate(expr(f"array{_BINARY_SEARCH_STEPS}"), lit(0), advance)


def _select_last_days(selected: DataFrame) -> DataFrame:
    return selected.select("selection_id", "currency_code", "name_en", "last_day.*")


def _unique_value_or_null(name: str) -> Column:
    """Return the value shared by all rows in a group, or null if they differ or any is null."""
    return when(
        (F.min(name) == F.max(name)) & (F.count(name) == F.count("*")), F.min(name)
    )

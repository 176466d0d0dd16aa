"""Pattern detection in rate series: drawdowns, streaks, swings and spikes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    create_map,
    first,
    get,
    inline,
    lag,
    lit,
    signum,
    sort_array,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from ratemill.functions.money import median_of_sorted, percent_change
from ratemill.operators.series import (
    series_window,
    collect_history,
    known_changes,
    with_change,
)
from ratemill.schemas import FACT_KEY, SERIES_KEY

# Enough scale for a change that is halved twice: once for the median and again for the MAD.
_MEDIAN_PERCENT_TYPE = "decimal(30,6)"
_SWINGS_TYPE = (
    "array<struct<rate_date: date, rate_per_unit: decimal(18,6), kind: string,"
    " confirmed_date: date>>"
)


def compute_max_drawdown(facts: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery dates.

    Only positive rates are used. Ties are broken by earliest date, and the dates are null for a
    series with no drawdown.
    """
    rate = col("rate_per_unit")
    day = col("rate_date")
    date_tiebreaker = (-unix_date(day)).alias("earliness")
    running_peak = F.max(struct(rate, date_tiebreaker, day)).over(series_window())
    drawdown = struct(col("depth"), date_tiebreaker, day, col("peak"))
    is_recovered = (day > col("worst.rate_date")) & (
        rate >= col("worst.peak.rate_per_unit")
    )
    max_drawdowns = (
        facts.filter(rate > 0)
        .withColumn("peak", running_peak)
        .withColumn("depth", F.abs(percent_change(rate, col("peak.rate_per_unit"))))
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy(*SERIES_KEY)))
        .groupBy(*SERIES_KEY)
        .agg(
            first("worst").alias("worst"),
            F.min(when(is_recovered, day)).alias("recovery"),
        )
    )
    has_drawdown = col("worst.depth") > 0
    return max_drawdowns.select(
        *SERIES_KEY,
        col("worst.depth").alias("drawdown_pct"),
        when(has_drawdown, col("worst.peak.rate_date")).alias("peak_date"),
        when(has_drawdown, col("worst.rate_date")).alias("trough_date"),
        when(has_drawdown, col("recovery")).alias("recovery_date"),
    )


def direction_streaks(facts: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least `min_length` consecutive rises or falls. A zero change ends a run."""
    direction = col("direction")
    direction_by_sign = create_map(lit(1.0), lit("up"), lit(-1.0), lit("down"))
    direction_changed = ~direction.eqNullSafe(lag(direction).over(series_window()))
    return (
        with_change(facts)
        .withColumn(
            "direction", try_element_at(direction_by_sign, signum("pct_change"))
        )
        .withColumn("turn_date", when(direction_changed, col("rate_date")))
        .withColumn("start_date", F.max("turn_date").over(series_window()))
        .filter(direction.isNotNull())
        .groupBy(*SERIES_KEY, "start_date", "direction")
        .agg(F.max("rate_date").alias("end_date"), count("*").alias("observations"))
        .filter(col("observations") >= min_length)
        .select(*SERIES_KEY, "start_date", "end_date", "direction", "observations")
    )


def find_trend_swings(
    facts: DataFrame, reversal: Decimal = Decimal("0.03")
) -> DataFrame:
    """Find each series' alternating peaks and troughs, each confirmed by a subsequent `reversal`.

    The search starts with a peak and uses only positive rates. Each step depends on the previous
    one, so it is implemented as a fold over the series' history.
    """
    down_factor = lit(1 - reversal)
    up_factor = lit(1 + reversal)

    def make_state(rising: Column, extreme: Column, swings: Column) -> Column:
        return struct(
            rising.alias("rising"), extreme.alias("extreme"), swings.alias("swings")
        )

    def update_state(state: Column, day: Column) -> Column:
        rising = state["rising"]
        extreme = state["extreme"]
        swings = state["swings"]
        rate = day["rate_per_unit"]
        extreme_rate = extreme["rate_per_unit"]
        is_new_extreme = when(rising, rate > extreme_rate).otherwise(
            rate < extreme_rate
        )
        is_reversal = when(rising, rate <= extreme_rate * down_factor).otherwise(
            rate >= extreme_rate * up_factor
        )
        kind = when(rising, "peak").otherwise("trough")
        swing = array(
            struct(extreme["rate_date"], extreme_rate, kind, day["rate_date"])
        )
        return (
            when(is_new_extreme, make_state(rising, day, swings))
            .when(
                is_reversal,
                make_state(~rising, day, concat(swings, swing.cast(_SWINGS_TYPE))),
            )
            .otherwise(state)
        )

    histories = (
        facts.filter(col("rate_per_unit") > 0)
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(collect_history("rate_per_unit").alias("days"))
    )
    initial_state = make_state(lit(True), get("days", 0), array().cast(_SWINGS_TYPE))
    return histories.select(
        *SERIES_KEY, inline(aggregate("days", initial_state, update_state)["swings"])
    )


def rate_spikes(
    facts: DataFrame,
    min_observations: int = 20,
    min_deviation: int = 1,
    mad_factor: int = 10,
) -> DataFrame:
    """Find outlier changes in each series, such as those caused by a misplaced decimal point.

    A spike deviates from the median change by at least `min_deviation` percentage points and by more
    than `mad_factor` times the median absolute deviation (MAD), which is robust to the spikes.
    """

    def abs_deviation(change: Column) -> Column:
        return F.abs(change - col("median_change"))

    def is_spike(day: Column) -> Column:
        deviation = abs_deviation(day["pct_change"])
        return (deviation >= min_deviation) & (deviation > col("mad") * mad_factor)

    days = collect_list(struct("rate_date", "pct_change"))
    return (
        known_changes(facts)
        .groupBy(*SERIES_KEY)
        .agg(days.alias("days"), count("*").alias("observations"))
        .filter(col("observations") >= min_observations)
        .withColumn("changes", sort_array("days.pct_change"))
        .withColumn(
            "median_change", median_of_sorted(col("changes")).cast(_MEDIAN_PERCENT_TYPE)
        )
        .withColumn("distances", sort_array(transform("changes", abs_deviation)))
        .withColumn(
            "mad", median_of_sorted(col("distances")).cast(_MEDIAN_PERCENT_TYPE)
        )
        .select(*SERIES_KEY, inline(F.filter("days", is_spike)), "median_change", "mad")
        .select(*FACT_KEY, "pct_change", "median_change", "mad")
    )

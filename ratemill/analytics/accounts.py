"""Account valuation: currency conversion, month-end revaluation and value at risk.

A *position* is an account's balance in one currency within one feed.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_distinct,
    array_except,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    greatest,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ratemill.functions.money import exact_product, exact_quotient
from ratemill.operators.as_of import with_fact_as_of
from ratemill.operators.series import collect_history, known_changes
from ratemill.operators.skew import lookup_join, salted_join, estimate_sort_partitions
from ratemill.schemas import FACT_KEY, SERIES_KEY, UNIT_PRICE, VALUE
from ratemill.sources.scratch import materialize

ACCOUNT_KEY = ["feed_id", "account_id"]
POSITION_KEY = [*ACCOUNT_KEY, "currency_code"]

_BLOCK_KEY = ["feed_id", "block"]
_POSITIONS_PER_BUCKET = 2_000
_SERIES_PER_BLOCK = 128
# Pre-aggregate each feed's dates in this many partitions so no single task collects all its series.
_CALENDAR_PARTITIONS = 256


def convert_amounts(
    amounts: DataFrame, facts: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Convert each amount to its target currency at the rates as of its date, however stale.

    A feed's home currency always has a rate of 1. `status` is 'incomplete' if the amount, its date
    or a currency code is null, 'no_rate' if a rate is missing, 'bad_rate' if a rate is not positive,
    and 'converted' otherwise. The result is rounded once, half away from zero.
    """
    is_complete = expr(
        "amount IS NOT NULL AND amount_date IS NOT NULL "
        "AND currency_code IS NOT NULL AND target_code IS NOT NULL"
    )
    legs = amounts.select(
        "amount_id",
        "feed_id",
        col("amount_date").alias("rate_date"),
        when(is_complete, col("amount")).alias("amount"),
        posexplode_outer(
            when(is_complete, array("currency_code", "target_code"))
        ).alias("leg", "currency_code"),
    )
    leg_aggs = (
        F.max(when(col("leg") == leg, col(f"fact.{field}"))).alias(f"{side}_{name}")
        for leg, side in enumerate(("source", "target"))
        for name, field in (("rate", "rate_per_unit"), ("rate_date", "rate_date"))
    )
    amounts_with_rates = (
        with_fact_as_of(legs, _with_home_currencies(facts, feeds))
        .groupBy("amount_id")
        .agg(F.max("amount").alias("amount"), *leg_aggs)
    )
    amount = col("amount")
    source_rate = col("source_rate")
    target_rate = col("target_rate")
    status = (
        when(amount.isNull(), "incomplete")
        .when(source_rate.isNull() | target_rate.isNull(), "no_rate")
        .when((source_rate <= 0) | (target_rate <= 0), "bad_rate")
        .otherwise("converted")
    )
    converted = when(
        status == "converted", exact_quotient(amount * source_rate, target_rate)
    )
    return amounts_with_rates.select(
        "amount_id",
        status.alias("status"),
        *amounts_with_rates.columns[2:],
        converted.alias("converted_amount"),
    )


def revalue_balances(amounts: DataFrame, facts: DataFrame) -> DataFrame:
    """Revalue each position at every month end, from its first booking to the last in `amounts`.

    Each date uses the latest positive rate as of that date; amounts without a rate are excluded.
    The monthly change in `closing_value` is the sum of `booked_value` (bookings valued at their
    booking-date rates) and `fx_gain` (the effect of rate movements on the balance).
    """
    month_window = Window.partitionBy(*POSITION_KEY).orderBy("month")
    bookings = (
        _join_booking_rates(amounts, facts)
        .groupBy(*POSITION_KEY, trunc("rate_date", "month").alias("month"))
        .agg(
            F.sum("amount").alias("moved"),
            F.sum(F.round(col("amount") * col("fact.rate_per_unit"), 4)).alias(
                "booked"
            ),
        )
    )
    held_until = coalesce(
        add_months(lead("month").over(month_window), -1), _closing_date(amounts)
    )
    monthly_balances = (
        materialize(bookings, "bookings")
        .withColumns(
            {"balance": F.sum("moved").over(month_window), "held_until": held_until}
        )
        .withColumn(
            "held", expr("explode(sequence(month, held_until, INTERVAL 1 MONTH))")
        )
        .select(
            *POSITION_KEY,
            last_day("held").alias("rate_date"),
            col("balance").cast("decimal(28,4)"),
            expr("if(held = month, booked, 0)").cast(VALUE).alias("booked_value"),
        )
    )
    revalued = with_fact_as_of(monthly_balances, _filter_positive_rates(facts)).select(
        *POSITION_KEY,
        col("rate_date").alias("month"),
        "balance",
        col("fact.rate_per_unit").alias("closing_rate"),
        exact_product(col("balance"), col("fact.rate_per_unit")).alias("closing_value"),
        "booked_value",
    )
    opening_value = lag("closing_value", default=0).over(month_window)
    fx_gain = col("closing_value") - col("booked_value") - opening_value
    return revalued.withColumn("fx_gain", fx_gain).withColumnRenamed(
        "month", "month_end"
    )


def value_at_risk(
    amounts: DataFrame, facts: DataFrame, tail_divisor: int = 20
) -> DataFrame:
    """Compute historical-simulation value at risk for each account's positions at the last close.

    Every date on which the feed has a rate change is a scenario; outliers are not trimmed. The tail
    is the worst 1/`tail_divisor` of the scenarios: `value_at_risk` is its smallest loss and
    `expected_shortfall` its mean.

    A feed's changes are shuffled in blocks of currencies, one row per block, and blocks with many
    accounts are salted across tasks. After the join, an account's losses are summed in an array
    with one element per scenario, which avoids exploding to one row per position and date.
    """
    histories = materialize(_build_change_histories(facts), "histories")
    calendars = materialize(_build_scenario_calendars(histories), "calendars")
    feed_sizes = calendars.select(
        "feed_id", "blocks", size("dates").cast("long").alias("scenarios")
    )
    exposures = materialize(_compute_exposures(amounts, facts), "exposures")
    holdings = (
        _assign_blocks(exposures, feed_sizes, split_by="account_id")
        .groupBy(*ACCOUNT_KEY, "scenarios", "block")
        .agg(
            sort_array(collect_list(struct("currency_code", "exposure"))).alias("held")
        )
    )
    zero_losses = array_repeat(lit(0.0), col("scenarios").cast("int"))
    losses = (
        salted_join(
            holdings,
            _build_change_blocks(histories, calendars),
            _BLOCK_KEY,
            "left",
            split_by=["account_id"],
            rows_per_lane=_POSITIONS_PER_BUCKET,
            counts=holdings.groupBy(*_BLOCK_KEY).agg(
                F.sum(size("held")).alias("count")
            ),
        )
        .select(
            *ACCOUNT_KEY,
            "scenarios",
            aggregate("held", zero_losses, _add_position_losses).alias("part"),
        )
        .groupBy(*ACCOUNT_KEY, "scenarios")
        .agg(
            aggregate(collect_list("part"), zero_losses, _sum_loss_arrays).alias(
                "losses"
            )
        )
    )

    losses_desc = sort_array("losses", asc=False)
    tail_losses = F.slice(
        losses_desc, 1, ceil(col("scenarios") / tail_divisor).cast("int")
    )
    tail_min = array_min("worst") + 0.0
    tail_mean = aggregate("worst", lit(0.0), lambda acc, loss: acc + loss) / size(
        "worst"
    )
    return losses.withColumn("worst", tail_losses).select(
        *ACCOUNT_KEY,
        "scenarios",
        tail_min.alias("value_at_risk"),
        greatest(tail_mean, tail_min).alias("expected_shortfall"),
    )


def _build_change_histories(facts: DataFrame) -> DataFrame:
    """Return one row per series, with its changes in a `days` array that has one entry per date."""
    return (
        known_changes(facts.repartition(estimate_sort_partitions(facts), *SERIES_KEY))
        .groupBy(*FACT_KEY)
        .agg(F.sum(col("pct_change").cast("double")).alias("change"))
        .groupBy(*SERIES_KEY)
        .agg(collect_history("change").alias("days"))
    )


def _build_scenario_calendars(histories: DataFrame) -> DataFrame:
    """Return each feed's scenario `dates` and the number of `blocks` needed for its series."""
    dates = array_distinct(flatten(collect_list("dates"))).alias("dates")
    partition = pmod(F.hash("currency_code"), lit(_CALENDAR_PARTITIONS)).alias("part")
    return (
        histories.select("feed_id", partition, col("days.rate_date").alias("dates"))
        .groupBy("feed_id", "part")
        .agg(dates, count("*").alias("series"))
        .groupBy("feed_id")
        .agg(dates, ceil(F.sum("series") / _SERIES_PER_BLOCK).alias("blocks"))
    )


def _assign_blocks(df: DataFrame, feeds: DataFrame, *, split_by: str) -> DataFrame:
    """Join `feeds`, which must have a `blocks` count, and hash each row's currency to a `block`."""
    joined = lookup_join(df, feeds, "feed_id", split_by=[split_by])
    return joined.withColumn("block", pmod(xxhash64("currency_code"), col("blocks")))


def _build_change_blocks(histories: DataFrame, calendars: DataFrame) -> DataFrame:
    """Build each block's `changes` map from currency to its change per scenario, oldest first."""
    zero_filled_days = transform(
        array_except("dates", "days.rate_date"),
        lambda day: struct(day.alias("rate_date"), lit(0.0).alias("change")),
    )
    changes = sort_array(concat("days", zero_filled_days))["change"]
    return (
        _assign_blocks(histories, calendars, split_by="currency_code")
        .select(*_BLOCK_KEY, struct("currency_code", changes).alias("entry"))
        .groupBy(*_BLOCK_KEY)
        .agg(map_from_entries(collect_list("entry")).alias("changes"))
    )


def _add_position_losses(losses: Column, position: Column) -> Column:
    """Add a position's scenario losses to `losses`, skipping currencies missing from `changes`."""
    changes = try_element_at("changes", position["currency_code"])
    exposure = coalesce(position["exposure"], lit(0.0))
    updated_losses = zip_with(
        losses, changes, lambda loss, change: loss + exposure * change / -100
    )
    return coalesce(updated_losses, losses)


def _sum_loss_arrays(losses: Column, other_losses: Column) -> Column:
    return zip_with(losses, other_losses, lambda x, y: x + y)


def _compute_exposures(amounts: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each position's `closing_value` for the last month only, skipping earlier months."""
    balances = (
        _join_booking_rates(amounts, facts)
        .groupBy(*POSITION_KEY)
        .agg(F.sum("amount").alias("balance"))
    )
    balances = materialize(balances, "balances").withColumn(
        "rate_date", _closing_date(amounts)
    )
    closing_value = exact_product(col("balance"), col("fact.rate_per_unit"))
    return with_fact_as_of(balances, _filter_positive_rates(facts)).select(
        *POSITION_KEY, closing_value.cast("double").alias("exposure")
    )


def _join_booking_rates(amounts: DataFrame, facts: DataFrame) -> DataFrame:
    bookings = amounts.selectExpr(
        "amount_id", *POSITION_KEY, "amount_date AS rate_date", "amount"
    )
    return with_fact_as_of(bookings.dropna(), _filter_positive_rates(facts)).filter(
        isnotnull("fact")
    )


def _closing_date(amounts: DataFrame) -> Column:
    """Return the last day of the latest month in `amounts`."""
    return lit(amounts.agg(last_day(F.max("amount_date"))).first()[0]).cast("date")


def _filter_positive_rates(facts: DataFrame) -> DataFrame:
    return facts.filter(col("rate_per_unit") > 0)


def _with_home_currencies(facts: DataFrame, feeds: DataFrame) -> DataFrame:
    """Fix each feed's home currency at a rate of 1 for all dates, overriding any quoted rates."""
    home_rates = feeds.select(
        "feed_id",
        col("home_currency").alias("currency_code"),
        lit(None).cast("date").alias("rate_date"),
        lit(Decimal(1)).cast(UNIT_PRICE).alias("rate_per_unit"),
    ).filter(isnotnull("currency_code"))
    foreign_rates = facts.select(*FACT_KEY, "rate_per_unit").join(
        home_rates, SERIES_KEY, "left_anti"
    )
    return foreign_rates.unionByName(home_rates)

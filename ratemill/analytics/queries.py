"""Named analytics queries. Each reads its input tables from `data_dir` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.analytics import (
    accounts,
    audits,
    comparisons,
    dashboard,
    history,
    patterns,
    reports,
    serving,
    sketches,
)
from ratemill.ingest.constraints import filter_loadable_rates
from ratemill.ingest.queries import parse_rates
from ratemill.schemas import ARRIVAL_ORDER, FACT_KEY, MEASURE_COLUMNS, SERIES_KEY
from ratemill.sources.scratch import materialize
from ratemill.sources.tables import (
    read_amounts,
    read_facts,
    read_feeds,
    read_selections,
    read_staged_rates,
    read_star_schema,
)


def rates_with_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the serving view for ad-hoc SQL and query it by name."""
    serving.register_view(*read_star_schema(spark, data_dir))
    return spark.sql(f"SELECT * FROM {serving.VIEW_NAME}")


def headline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest rate and change for the five headline currencies."""
    return reports.get_headline_rates(*read_star_schema(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top five currencies by absolute change on its latest date."""
    return reports.get_top_movers(*read_star_schema(spark, data_dir))


def volatility_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten currencies by 30-day volatility (at least five observations)."""
    return reports.rank_by_volatility(*read_star_schema(spark, data_dir))


def volatility_no_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility leaderboard, including newly quoted currencies."""
    leaderboard = reports.rank_by_volatility(
        *read_star_schema(spark, data_dir), min_observations=1
    )
    return leaderboard.select("feed_id", "place", "currency_code", "volatility_30d")


def usd_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest 60 USD rates with their seven-observation moving average."""
    return reports.get_currency_trend(*read_star_schema(spark, data_dir))


def indexed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline currencies' rates over the trailing year, rebased to 100."""
    return reports.compute_indexed_performance(*read_star_schema(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feed's currencies by their change over 90 days."""
    return reports.rank_by_period_change(*read_star_schema(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPI cards for each saved selection."""
    return dashboard.kpi_cards(_load_selected_series(spark, data_dir))


def selection_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's latest date, rate and change, null where its currencies differ."""
    return dashboard.get_latest_values(
        _load_selected_series(spark, data_dir), read_selections(spark, data_dir)
    )


def selection_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movers on each selection's latest date."""
    return dashboard.movers(_load_selected_series(spark, data_dir))


def selection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history page for each selection, newest first."""
    return dashboard.history(_load_selected_series(spark, data_dir))


def selection_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's rates rebased to 100 for the comparison chart."""
    return dashboard.indexed(_load_selected_series(spark, data_dir, with_change=False))


def selection_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each selection's currencies by change over its date range, largest first."""
    # Ranking scans its input twice, so materialize the range endpoints first.
    endpoints = _load_selected_series(spark, data_dir, with_change=False).drop("days")
    return dashboard.period_change(materialize(endpoints, "selected-ends"))


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change of every stored rate."""
    return history.daily_change(read_facts(spark, data_dir))


def moving_average_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-observation moving average per series and date."""
    rates = read_facts(spark, data_dir).select(*FACT_KEY, "rate_per_unit")
    return history.with_moving_average(rates)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day volatility per series and date."""
    return history.rolling_volatility(read_facts(spark, data_dir))


def movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movers per feed and date."""
    return history.movers_history(read_facts(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly open, high, low, close and mean of each series."""
    return history.monthly_summary(read_facts(spark, data_dir))


def rates_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective rate for every calendar day, forward-filling weekends and gaps."""
    return history.rates_in_force(read_facts(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown and whether it has recovered."""
    return patterns.compute_max_drawdown(read_facts(spark, data_dir))


def direction_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive increases or decreases."""
    return patterns.direction_streaks(read_facts(spark, data_dir))


def trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peaks and troughs confirmed by a three percent reversal."""
    return patterns.find_trend_swings(read_facts(spark, data_dir))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily changes that are outliers for their series."""
    return patterns.rate_spikes(read_facts(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross rate of every currency against each headline currency."""
    return comparisons.cross_rates(read_facts(spark, data_dir))


def headline_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot rates to one row per feed and date, with a column for each headline currency."""
    return comparisons.pivot_rates(read_facts(spark, data_dir))


def feed_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely feeds with the same home currency agree on each rate."""
    return comparisons.feed_consensus(
        read_facts(spark, data_dir), read_feeds(spark, data_dir)
    )


def diff_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rates whose published change does not match the stored history."""
    return audits.find_diff_mismatches(read_facts(spark, data_dir))


def nominal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose history is inconsistent with their current nominal."""
    return audits.nominal_drift(*read_star_schema(spark, data_dir))


def publication_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's date coverage, including gaps and incomplete days."""
    return audits.publication_coverage(read_facts(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies that are missing on their feed's latest date."""
    return audits.stale_series(*read_star_schema(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored facts with the payload archive."""
    return audits.reconcile_with_archive(
        read_facts(spark, data_dir), _materialize_valid_rates(spark, data_dir)
    )


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of corrections in the payload archive."""
    return audits.find_rate_revisions(_materialize_valid_rates(spark, data_dir))


def currency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each currency's names and nominal."""
    return audits.build_currency_versions(
        filter_loadable_rates(read_staged_rates(spark, data_dir))
    )


def change_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each currency's daily change."""
    return sketches.estimate_change_quantiles(read_facts(spark, data_dir))


def distinct_rates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct facts and series in the staged rates."""
    return sketches.estimate_load_size(read_staged_rates(spark, data_dir))


def frequent_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent series (heavy hitters) in the staged rates."""
    return sketches.find_frequent_series(read_staged_rates(spark, data_dir))


def convert_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each booked amount to its target currency at the rates effective on its date."""
    amounts = read_amounts(spark, data_dir)
    facts = read_facts(spark, data_dir)
    return accounts.convert_amounts(amounts, facts, read_feeds(spark, data_dir))


def balance_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each balance at month end, separating FX gains from bookings."""
    return accounts.revalue_balances(
        read_amounts(spark, data_dir), read_facts(spark, data_dir)
    )


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's one-day 95 percent value at risk and expected shortfall."""
    return accounts.value_at_risk(
        read_amounts(spark, data_dir), read_facts(spark, data_dir)
    )


def _load_selected_series(
    spark: SparkSession, data_dir: str, *, with_change: bool = True
) -> DataFrame:
    facts, currencies = read_star_schema(spark, data_dir)
    enriched_facts = facts.join(currencies, SERIES_KEY)
    rates = serving.serving_rows(facts, currencies) if with_change else enriched_facts
    return dashboard.get_selected_series(
        rates, read_selections(spark, data_dir), currencies
    )


def _materialize_valid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the archive's valid rates so audits that scan them twice parse only once."""
    rates = parse_rates(spark, data_dir).select(
        *FACT_KEY, *ARRIVAL_ORDER, *MEASURE_COLUMNS
    )
    return materialize(rates, "deliveries")

"""Edge-case tests for reports and dashboard pages, checked against hand-computed values."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from statistics import mean, stdev

from ratemill import schemas
from ratemill.analytics import dashboard, history, patterns, reports
from ratemill.analytics.serving import serving_rows
from tests.builders import (
    day,
    to_decimals,
    make_fact,
    make_facts_df,
    make_df,
    series,
    make_star_schema,
)
from tests.compare import column, rows


def selected(spark, star_schema, **selection):
    selections_df = make_df(
        spark, schemas.SELECTIONS, [{"selection_id": 1, "feed_id": 1} | selection]
    )
    return dashboard.get_selected_series(serving_rows(*star_schema), selections_df)


def test_daily_change_spans_gaps_and_is_null_after_zero_rate(spark):
    facts_df = make_facts_df(
        spark, series("USD", [5, 0, 200, None, None, "200.0001", 200, "199.9999"])
    )
    expected = to_decimals(None, -100, None, "0.0001", 0, "-0.0001")
    assert column(history.daily_change(facts_df), "pct_change") == expected


def test_month_of_trading_days_matches_python_decimal_reference(spark):
    rng = random.Random(8)
    day_offsets = [offset for offset in range(26) if offset % 7 < 5]
    prices = [Decimal(rng.randint(1_190_000, 1_210_000)) / 100 for _ in day_offsets]
    star_schema = make_star_schema(
        spark, [make_fact("USD", *quote) for quote in zip(day_offsets, prices)]
    )

    def round_half_up(places: int, value: Decimal) -> Decimal:
        return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)

    changes = [
        round_half_up(4, 100 * (new - old) / old) for old, new in pairwise(prices)
    ]
    moving_averages = [
        round_half_up(4, mean(prices[: i + 1][-7:])) for i in range(len(prices))
    ]
    rebased = [round_half_up(2, 100 * price / prices[0]) for price in prices]
    assert column(serving_rows(*star_schema), "pct_change") == [None, *changes]
    assert column(reports.get_currency_trend(*star_schema), "ma_7d") == moving_averages
    assert (
        column(reports.compute_indexed_performance(*star_schema), "indexed_value")
        == rebased
    )
    assert rows(reports.rank_by_period_change(*star_schema), "pct_change_90d") == [
        (rebased[-1] - 100,)
    ]
    ranked = rows(
        reports.rank_by_volatility(*star_schema), "volatility_30d", "avg_daily_pct"
    )
    assert ranked == [
        (float(round_half_up(4, stdev(changes))), round_half_up(4, mean(changes)))
    ]


def test_stale_currency_has_kpi_card_but_no_headline_rate(spark):
    star_schema = make_star_schema(
        spark, series("USD", [10, 11]), series("CNY", [None, None, 2])
    )
    assert rows(reports.get_headline_rates(*star_schema), "place", "currency_code") == [
        (5, "CNY")
    ]
    assert rows(dashboard.kpi_cards(selected(spark, star_schema))) == [
        (1, "CNY", day(2), 2, None, "#F2A93B"),
        (1, "USD", day(1), 11, 10, "#2ECC71"),
    ]


def test_top_movers_preserve_sign_and_break_ties_by_currency_code(spark):
    latest_prices = {"A": 109, "B": 92, "C": 107, "D": 94, "F": 102, "E": 98, "NO": 200}
    feed_1_series = [
        series(code, [100, price]) for code, price in latest_prices.items()
    ]
    feed_2_series = [series("A", [1, 2], feed_id=2), series("NO", [1, 2, 3], feed_id=2)]
    movers_df = reports.get_top_movers(
        *make_star_schema(spark, *feed_1_series, *feed_2_series, unlisted=["NO"])
    )
    assert column(movers_df, "pct_change", by="place") == [9, -8, 7, -6, -2]


def test_volatility_window_spans_31_dates_and_includes_first_change(spark):
    star_schema = make_star_schema(
        spark,
        series("IN", [1, 100, 110, 110, 110, 110, 110], start=-2),
        series("FEW", [100, 100, 100, 100, "100.0001"]),
        series("ONE", [1, 2], start=29),
    )
    columns = (
        "place",
        "currency_code",
        "volatility_30d",
        "avg_daily_pct",
        "observations",
    )
    assert rows(reports.rank_by_volatility(*star_schema), *columns) == [
        (1, "IN", 4.4721, 2, 5)
    ]
    assert rows(
        reports.rank_by_volatility(*star_schema, min_observations=1), *columns
    ) == [
        (1, "ONE", None, 100, 1),
        (2, "IN", 4.4721, 2, 5),
        (3, "FEW", 0.0001, 0, 4),
    ]


def test_moving_average_includes_rows_before_output_range(spark):
    star_schema = make_star_schema(
        spark, series("USD", range(1, 101)), series("USD", [1, None, 2], feed_id=2)
    )
    trend = rows(reports.get_currency_trend(*star_schema), "feed_id", "ma_7d")
    assert trend == [
        *((1, average) for average in range(38, 98)),
        (2, 1),
        (2, Decimal("1.5")),
    ]


def test_one_year_lookback_from_leap_day_starts_on_february_28(spark):
    prices = {date(2023, 2, 27): 1, date(2023, 2, 28): 8, date(2024, 2, 29): "8.0004"}
    star_schema = make_star_schema(
        spark,
        [make_fact("EUR", rate_date, price) for rate_date, price in prices.items()],
    )
    assert column(
        reports.compute_indexed_performance(*star_schema), "indexed_value"
    ) == to_decimals(100, "100.01")


def test_period_change_is_zero_for_single_row_and_ranks_zero_base_last(spark):
    star_schema = make_star_schema(
        spark,
        series("NIL", [0, 5]),
        series("ONE", [3], start=90),
        series("DN", [1000, 3, 2], start=-1),
        series("OLD", [1], start=-1),
    )
    ranked = rows(
        reports.rank_by_period_change(*star_schema),
        "place",
        "currency_code",
        "pct_change_90d",
    )
    assert ranked == [(1, "ONE", 0), (2, "DN", Decimal("-33.33")), (3, "NIL", None)]


def test_date_range_includes_first_change_and_rebases_per_currency(spark):
    star_schema = make_star_schema(
        spark, series("USD", [1, 2, 3, 4]), series("EUR", [None, None, 8, 9])
    )
    selected_df = selected(
        spark, star_schema, codes=[], start_date=day(1), end_date=day(2)
    )
    assert rows(
        dashboard.history(selected_df), "place", "currency_code", "pct_change"
    ) == [
        (1, "EUR", None),
        (2, "USD", 50),
        (3, "USD", 100),
    ]
    rebased = rows(dashboard.indexed(selected_df), "currency_code", "indexed_value")
    assert rebased == [("EUR", 100), ("USD", 100), ("USD", 150)]


def test_swing_is_confirmed_exactly_at_the_threshold(spark):
    facts_df = make_facts_df(
        spark, series("USD", [90, 100, 100, "97.000001", 97, 0, "99.91", 200])
    )
    assert rows(
        patterns.find_trend_swings(facts_df), "rate_date", "kind", "confirmed_date"
    ) == [
        (day(1), "peak", day(4)),
        (day(4), "trough", day(6)),
    ]


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    facts_df = make_facts_df(
        spark, series("A", [10, 10, 5, -1, 5, 10, 20, 10]), series("B", [1, 2])
    )
    assert rows(patterns.compute_max_drawdown(facts_df)) == [
        (1, "A", 50, day(0), day(2), day(5)),
        (1, "B", 0, None, None, None),
    ]

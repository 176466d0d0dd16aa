"""Edge-case tests for the named queries, using small inputs and hand-calculated expected values."""

from datetime import date
from decimal import Decimal as D
from itertools import accumulate

import pytest

from ratemill.catalogue import discover_queries
from tests.builders import (
    make_amount,
    make_currency,
    day,
    make_fact,
    make_payload,
    make_record,
    series,
    staged,
    write_tables,
)
from tests.compare import rows

UP, DOWN, FLAT = "#2ECC71", "#E15554", "#F2A93B"


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given rate series and additional tables.

    Unless provided, `dim_currency` defaults to one row per currency and feed in the series.
    """

    def run_query(
        query_name: str, *rate_series: list[dict], **tables: list[dict]
    ) -> list[tuple]:
        facts = [row for series_rows in rate_series for row in series_rows]
        series_keys = {(row["currency_code"], row["feed_id"]) for row in facts}
        currencies = [make_currency(*key) for key in series_keys]
        input_dir = write_tables(
            tmp_path, **{"fact_rates": facts, "dim_currency": currencies} | tables
        )
        return rows(discover_queries()[query_name](spark, input_dir))

    return run_query


def make_selection(selection_id: int, codes=None, start=None, end=None) -> dict:
    dates = {"start_date": start, "end_date": end}
    dates = {
        column: day(offset) for column, offset in dates.items() if offset is not None
    }
    return {"selection_id": selection_id, "feed_id": 1, "codes": codes} | dates


def series_from_signs(code: str, signs, feed_id: int = 1) -> list[dict]:
    """Build a rate series that rises 25% for each +1, falls 20% for each -1 and is unchanged for each 0."""
    factors = ({1: D("1.25"), -1: D("0.8"), 0: 1}[sign] for sign in signs)
    return series(
        code,
        accumulate(factors, lambda acc, factor: acc * factor, initial=D(100)),
        feed_id=feed_id,
    )


def test_selection_latest_returns_null_for_values_that_differ_across_currencies(ask):
    selections = [
        make_selection(1, ["A", "B"]),
        make_selection(2, ["A", "C"]),
        make_selection(3, end=0),
    ]
    selections += [
        make_selection(4, ["A", "OLD"], start=1, end=1),
        make_selection(5, start=2),
    ]
    rate_series = (
        series("A", [8, 10]),
        series("B", [16, 20]),
        series("C", [None, 10]),
        series("OLD", [8]),
    )
    assert ask("selection_latest", *rate_series, selections=selections) == [
        (1, day(1), None, 25, UP),
        (2, day(1), 10, None, FLAT),
        (3, day(0), None, None, FLAT),
        (4, day(1), 10, 25, UP),
        (5, None, None, None, FLAT),
    ]


def test_selection_movers_breaks_ties_by_code_and_never_falls_back_to_earlier_date(ask):
    closing_rates = {"a": 110, "Z": 90, "B": 100, "C": 101, "D": 150, "E": 100}
    rate_series = [series(code, [100, rate]) for code, rate in closing_rates.items()]
    selections = [make_selection(1, start=1, end=1), make_selection(2)]
    result = ask(
        "selection_movers",
        *rate_series,
        series("NEW", [1], start=2),
        selections=selections,
    )
    assert [(row[0], row[2], *row[-2:]) for row in result] == [
        (1, "D", 50, UP),
        (1, "Z", -10, DOWN),
        (1, "a", 10, UP),
        (1, "C", 1, UP),
        (1, "B", 0, FLAT),
    ]


def test_selection_change_uses_first_and_last_rate_in_range_per_currency(ask):
    rate_series = (
        series("A", [1, 4, 9, 3, 99]),
        series("B", [5, None, 7]),
        series("C", [1, 0, 5]),
    )
    assert ask(
        "selection_change", *rate_series, selections=[make_selection(1, [], 1, 3)]
    ) == [
        (1, 1, "B", "B name_en", day(2), day(2), 0),
        (1, 2, "A", "A name_en", day(1), day(3), -25),
        (1, 3, "C", "C name_en", day(1), day(2), None),
    ]


def test_rolling_volatility_uses_31_day_window_and_requires_five_changes(ask):
    rates = [100, 110, 110, 110, 110, *[None] * 26, 110, 110, None, 110]
    result = ask("rolling_volatility", series("A", rates))
    assert [row[2:] for row in result] == [
        (day(31), 5, pytest.approx(20**0.5)),
        (day(32), 5, 0),
    ]


def test_movers_history_includes_zero_change_and_excludes_change_from_zero(ask):
    result = ask(
        "movers_history",
        series("b", [4, 5, 5]),
        series("B", [4, 3]),
        series("N", [0, 1]),
    )
    expected = [(day(1), 1, "B", -25), (day(1), 2, "b", 25), (day(2), 1, "b", 0)]
    assert [row[1:] for row in result] == expected


def test_monthly_summary_rounds_half_away_from_zero_and_skips_empty_months(ask):
    facts = [
        make_fact("A", 0, "-2.000001"),
        make_fact("A", 30, 1),
        make_fact("A", 60, 3),
    ]
    min_rate = D("-2.000001")
    assert [row[2:] for row in ask("monthly_summary", facts)] == [
        (date(2024, 1, 1), 2, min_rate, 1, min_rate, 1, D("-0.500001"), None),
        (date(2024, 3, 1), 1, 3, 3, 3, 3, 3, 200),
    ]


def test_rates_are_forward_filled_to_last_date_of_feed(ask):
    rate_series = (
        series("A", [5, None, 0]),
        series("B", [7], start=3),
        series("A", [1], 9, feed_id=2),
    )
    assert [row[:3] + row[4:] for row in ask("rates_in_force", *rate_series)] == [
        (1, "A", day(0), 5, 0),
        (1, "A", day(1), 5, 1),
        (1, "A", day(2), 0, 0),
        (1, "A", day(3), 0, 1),
        (1, "B", day(3), 7, 0),
        (2, "A", day(9), 1, 0),
    ]


def test_streak_requires_five_moves_and_continues_across_date_gaps(ask):
    rates = [1, 2, 3, None, 4, 5, 6, 6, 7, 8, 9, 10, 9, 8, 7, 6, 5]
    result = [row[2:] for row in ask("direction_streaks", series("A", rates))]
    assert result == [(day(1), day(6), "up", 5), (day(12), day(16), "down", 5)]


def test_spike_requires_at_least_one_percent_move_and_twenty_changes(ask):
    series_specs = ("A", 20, 101), ("B", 20, "100.9999"), ("C", 19, 500)
    rate_series = [
        series(code, [100] * num_days + [last_rate])
        for code, num_days, last_rate in series_specs
    ]
    assert ask("rate_spikes", *rate_series) == [(1, "A", day(20), 1, 0, 0)]


def test_cross_rates_pairs_only_positive_rates_on_same_date(ask):
    rate_series = (
        series("USD", [8]),
        series("EUR", [10]),
        series("usd", [2, 2]),
        series("GBP", [0]),
    )
    assert [row[2:] for row in ask("cross_rates", *rate_series)] == [
        ("EUR", "USD", 1.25),
        ("USD", "EUR", 0.8),
        ("usd", "EUR", 0.2),
        ("usd", "USD", 0.25),
    ]


def test_wide_table_keeps_zero_rates_and_does_not_forward_fill(ask):
    rate_series = series("USD", [8]), series("CNY", [1, 0]), series("usd", [2, 2, 2])
    assert ask("headline_wide", *rate_series) == [
        (1, day(0), 8, None, None, None, 1),
        (1, day(1), None, None, None, None, 0),
    ]


def test_feed_is_outlier_only_when_over_two_percent_from_median(ask):
    rates_by_feed = {1: 98, 2: 99, 3: 101, 4: "102.000001", 5: 0, 6: 500, 7: 500}
    home_currencies = {**dict.fromkeys(range(1, 6), "AAA"), 6: None, 7: "BBB"}
    rate_series = (
        series("USD", [rate], feed_id=feed_id)
        for feed_id, rate in rates_by_feed.items()
    )
    feeds = [
        {"feed_id": feed_id, "home_currency": code}
        for feed_id, code in home_currencies.items()
    ]
    result = ask("feed_consensus", *rate_series, feeds=feeds)
    assert result == [("AAA", "USD", day(0), 4, 100, 98, D("102.000001"), 1)]


def test_reported_diff_is_reconciled_against_quoted_rate(ask):
    facts = [
        make_fact("A", day_offset, unit_rate, rate=D(10 * unit_rate), diff=D(diff))
        for day_offset, unit_rate, diff in ((0, 1, 99), (1, 2, 10), (9, 4, "19.9999"))
    ]
    result = ask("diff_reconciliation", facts)
    assert result == [(1, "A", day(9), day(1), D("19.9999"), 20, D("-0.0001"))]


def test_nominal_drift_tolerates_rounding_to_six_decimal_places(ask):
    unit_rates = ("0.666667", "0.666666", 2, "0.666667")
    facts = [
        make_fact("A", day_offset, unit_rate, rate=D(2))
        for day_offset, unit_rate in enumerate(unit_rates)
    ]
    currencies = [
        make_currency("A", nominal=3),
        make_currency("B", nominal=0),
        make_currency("C"),
    ]
    result = ask(
        "nominal_drift",
        facts,
        series("B", [0]),
        series("C", [1]),
        dim_currency=currencies,
    )
    assert result == [
        (1, "A", 3, 4, 2, day(1), day(2)),
        (1, "B", 0, 1, 1, day(0), day(0)),
    ]


def test_coverage_counts_missed_weekdays_but_not_weekends(ask):
    codes_by_day = {4: "AB", 7: "AC", 15: "a"}
    facts = [
        make_fact(code, day_offset, 1)
        for day_offset, codes in codes_by_day.items()
        for code in codes
    ]
    assert [row[1:] for row in ask("publication_coverage", facts)] == [
        (day(4), 2, None, None, None),
        (day(7), 2, 0, 1, 1),
        (day(15), 1, 5, 1, 2),
    ]


def test_staleness_is_measured_against_latest_date_in_feed(ask):
    currencies = [
        make_currency("A"),
        make_currency("NOW"),
        make_currency("A", feed_id=2),
    ]
    rate_series = series("A", [5, 6]), series("NOW", [1], start=3), series("OUT", [1])
    assert ask("stale_series", *rate_series, dim_currency=currencies) == [
        (1, "A", "A name_en", day(1), 6, 2),
        (2, "A", "A name_en", None, None, None),
    ]


def test_audit_compares_against_latest_payload_for_published_dates_only(ask):
    stored_facts = [
        make_fact(code, day_offset, 5, diff=D("-0.25"))
        for code, day_offset in zip("ABCC", (0, 0, 0, 1))
    ]
    latest_records = [
        make_record("A", rate=1),
        make_record("A", rate=5),
        make_record("B", rate=5, Diff="0"),
        make_record("D"),
    ]
    payloads = [
        make_payload(2, 0, latest_records),
        make_payload(1, 0, [make_record("A", rate=9)]),
    ]
    assert [
        (row[1], *row[3:])
        for row in ask("warehouse_audit", stored_facts, payloads=payloads)
    ] == [
        ("B", "differs", 5, 5),
        ("C", "not_published", 5, None),
        ("D", "not_stored", None, 100),
    ]


def test_reverting_to_earlier_nominal_creates_new_version(ask):
    nominals_by_day = {0: 1, 5: 1, 6: 10, 7: 0, 8: 1}
    staged_rows = [
        staged(2, offset, "A", offset, 1, nominal=nominal)
        for offset, nominal in nominals_by_day.items()
    ]
    result = ask(
        "currency_history",
        staged_rates=[*staged_rows, staged(1, 0, "A", 5, 1, nominal=7)],
    )
    expected_versions = [(1, day(0), day(6)), (1, day(8), None), (10, day(6), day(8))]
    assert [row[-3:] for row in result] == expected_versions


def test_series_with_half_a_percent_of_rows_is_frequent(ask):
    codes = (
        ["HOT"] * 5
        + ["LOW"] * 3
        + [f"{number:03}" for number in range(992)]
        + [None] * 9
    )
    staged_rows = [
        staged(1, pos, "", 0, 1, currency_code=code) for pos, code in enumerate(codes)
    ]
    result = ask("frequent_series_approx", staged_rates=staged_rows)
    assert result == [(1, "HOT", pytest.approx(5, abs=1), 1000)]


def test_correlation_requires_twenty_overlapping_changes(ask):
    rate_series = (
        series_from_signs("A", [1, -1] * 10),
        series_from_signs("B", [-1, 1] * 10),
        series_from_signs("C", [1, 1, -1, -1] * 5),
    )
    result = ask(
        "change_correlation",
        *rate_series,
        series_from_signs("D", [0] * 20),
        series_from_signs("E", [1] * 19),
    )
    assert {row[3] for row in result} == {20}
    assert {row[1] + row[2]: row[4] for row in result} == pytest.approx(
        {"AB": -1, "AC": 0, "BC": 0, "AD": None, "BD": None, "CD": None}
    )


def test_bloc_includes_currencies_connected_transitively_at_exact_threshold(ask):
    # Swapping one of the twenty pairs of moves gives a correlation of 0.9; swapping two gives 0.8.
    swap_counts = {"Z": 0, "Y": 1, "X": 2, "W": 4}
    rate_series = (
        series_from_signs(code, [-1, 1] * n + [1, -1] * (20 - n))
        for code, n in swap_counts.items()
    )
    result = [row[1:] for row in ask("currency_blocs", *rate_series)]
    assert result == [("W", "W", 1), ("X", "X", 3), ("Y", "X", 3), ("Z", "X", 3)]


def test_conversion_rounds_once_and_reports_failure_reasons(ask):
    bookings = [
        make_amount(1, 0, "USD", "0.0001", "EUR"),
        make_amount(2, 400, "USD", "-0.0001", "USD"),
        make_amount(3, -1, "AAA", 7),
        make_amount(4, -1, "USD", 7),
        make_amount(5, 1, "USD", 7, "EUR"),
        make_amount(6, 0, "USD", None),
        make_amount(7, 0, "BIG", "-99999999999999.9999", "LOW"),
    ]
    rate_series = (
        series("USD", [3]),
        series("EUR", [6, 0]),
        series("AAA", [9], start=-5),
    )
    extreme_series = series("BIG", ["999999999999.999999"]), series("LOW", ["0.000007"])
    feeds = [{"feed_id": 1, "home_currency": "AAA"}]
    *regular_rows, extreme_row = ask(
        "convert_amounts", *rate_series, *extreme_series, amounts=bookings, feeds=feeds
    )
    assert regular_rows == [
        (1, "converted", 3, day(0), 6, day(0), D("0.0001")),
        (2, "converted", 3, day(0), 3, day(0), D("-0.0001")),
        (3, "converted", 1, None, 1, None, 7),
        (4, "no_rate", None, None, 1, None, None),
        (5, "bad_rate", 3, day(0), 0, day(1), None),
        (6, "incomplete", None, None, None, None, None),
    ]
    assert extreme_row[-1] == D("-14285714285714285685714285714285.7143")


def test_month_end_revaluation_separates_bookings_from_fx_gains(ask):
    facts = [
        make_fact("USD", 0, 2),
        make_fact("USD", 30, 3),
        make_fact("USD", 40, 0),
        make_fact("USD", 70, 5),
    ]
    bookings = [
        make_amount(1, 1, "USD", 10),
        make_amount(2, 61, "USD", -4),
        make_amount(3, -1, "USD", 99),
    ]
    result = ask(
        "balance_revaluation",
        facts,
        amounts=[*bookings, make_amount(4, 91, "nil", None)],
    )
    assert [row[3:] for row in result] == [
        (date(2024, 1, 31), 10, 3, 30, 20, 10),
        (date(2024, 2, 29), 10, 3, 30, 0, 0),
        (date(2024, 3, 31), 6, 5, 30, -12, 12),
        (date(2024, 4, 30), 6, 5, 30, 0, 0),
    ]


def test_value_at_risk_is_second_worst_loss_of_21_scenarios(ask):
    rate_series = (
        series_from_signs("A", [0] * 21),
        series("B", [200, 100, 80, 100]),
        series("A", [1], feed_id=2),
    )
    holdings = {1: ("B", 1), 2: ("B", -1), 3: ("A", 5)}
    bookings = [
        make_amount(account_id, 5, *holding, account_id=account_id)
        for account_id, holding in holdings.items()
    ]
    booking_without_scenarios = make_amount(4, 5, "A", 1, feed_id=2)
    result = ask(
        "account_value_at_risk",
        *rate_series,
        amounts=[*bookings, booking_without_scenarios],
    )
    assert result == [(1, 1, 21, 20, 35), (1, 2, 21, 0, 12.5), (1, 3, 21, 0, 0)]


def test_reject_share_is_compared_with_previous_date_with_records(ask):
    invalid_rate_record = make_record(Rate="?")
    payloads = [
        make_payload(4, 0, [make_record(), invalid_rate_record]),
        make_payload(3, 1, []),
        make_payload(2, 2, "<html>"),
    ]
    payloads += [
        make_payload(n, 9, [make_record(), invalid_rate_record, invalid_rate_record, 7])
        for n in (0, 1)
    ]
    assert [row[1:] for row in ask("reject_trends", payloads=payloads)] == [
        (day(0), "Rate", 1, 2, 0.5, None, None),
        (day(9), "Rate", 4, 8, 0.5, day(0), 0.5),
        (day(9), "not_object", 2, 8, 0.25, day(0), 0),
    ]

"""Tests for shuffle volume and sort parallelism when no table is small enough to broadcast."""

import pytest

from ratemill.analytics import accounts, history
from ratemill.ingest.parsing import last_attempts
from ratemill.operators import sieve, skew
from ratemill.schemas import AMOUNTS, REQUEST_KEY
from ratemill.sources.scratch import Scratch
from tests.builders import (
    make_amount,
    make_facts_df,
    make_df,
    make_payload,
    make_payloads_df,
    series,
    make_star_schema,
)
from tests.compare import rows, get_shuffle_row_counts

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def make_twenty_feed_series() -> list[list[dict]]:
    return [series("USD", [10] * 30, feed_id=feed_id) for feed_id in range(20)]


def track_materialised_shuffle_rows(monkeypatch) -> list[int]:
    """Patch `Scratch.hold` and return a list that collects each materialised DataFrame's shuffle row counts."""
    shuffle_counts, original_hold = [], Scratch.hold

    def tracked_hold(scratch, df):
        shuffle_counts.extend(get_shuffle_row_counts(df))
        return original_hold(scratch, df)

    monkeypatch.setattr(Scratch, "hold", tracked_hold)
    return shuffle_counts


def test_correction_is_written_and_read_without_full_table_shuffle(
    spark, warehouse, monkeypatch
):
    warehouse.import_facts(
        make_facts_df(spark, *make_twenty_feed_series()), trusted=True
    )
    shuffle_counts = track_materialised_shuffle_rows(monkeypatch)
    warehouse.import_facts(make_facts_df(spark, series("USD", [11])))
    assert 0 < max(shuffle_counts) < 10
    facts_df, _ = warehouse.star()
    assert 0 < max(get_shuffle_row_counts(facts_df)) < 10
    assert rows(facts_df, "rate") == [(10,)] * 599 + [(11,)]


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    keys_df = spark.range(60).selectExpr("nullif(id, 0) AS key")
    even_keys_df = spark.range(0, 60, 2).selectExpr("int(nullif(id, 0)) AS key")
    unmatched_df = sieve.bloom_anti_join(
        keys_df.union(keys_df), even_keys_df, ["key"], ["key"]
    )
    assert rows(unmatched_df) == [
        (key,) for key in (None, *range(1, 60, 2)) for _ in range(2)
    ]


def test_refresh_shuffles_facts_and_export_once_each(spark, warehouse, monkeypatch):
    facts_df, currencies_df = make_star_schema(spark, *make_twenty_feed_series())
    warehouse.import_currencies(currencies_df, trusted=True)
    warehouse.import_facts(facts_df, trusted=True)
    warehouse.export()
    warehouse.import_facts(make_facts_df(spark, series("USD", [11])))
    shuffle_counts = track_materialised_shuffle_rows(monkeypatch)
    refresh_result = warehouse.refresh_export(currencies_df)
    assert (refresh_result.inserted, refresh_result.replaced) == (0, 2)
    assert [count for count in shuffle_counts if count > 100] == [600, 600]
    export_df = warehouse.read_export()
    assert max(get_shuffle_row_counts(export_df)) == 30
    assert rows(export_df) == rows(warehouse.serving_rows())


def test_archive_lookup_shuffles_only_requested_bodies(spark):
    archive_df = make_payloads_df(
        spark, *(make_payload(n, n // 2, f"body {n}") for n in range(200))
    )
    responses_df = last_attempts(
        archive_df,
        make_payloads_df(spark, make_payload(0, 7, None)).select(*REQUEST_KEY),
    )
    assert get_shuffle_row_counts(responses_df, carrying="body") == [1]
    assert rows(responses_df, "body") == [("body 15",)]


def test_movers_partition_count_scales_with_fact_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "_SORTED_ROWS_PER_TASK", 2)
    num_days = spark.sparkContext.defaultParallelism + 10
    facts_df = make_facts_df(
        spark, series("EUR", [1] * num_days), series("USD", range(1, num_days + 1))
    )
    movers_df = history.movers_history(facts_df, count=1)
    assert movers_df.rdd.getNumPartitions() == num_days
    assert rows(movers_df, "place", "currency_code") == [(1, "USD")] * (num_days - 1)


def test_value_at_risk_sums_losses_across_blocks_without_shuffling_per_account_day(
    spark, monkeypatch
):
    monkeypatch.setattr(accounts, "_SERIES_PER_BLOCK", 1)
    rates_by_code = {
        "USD": [4] * 10 + [2] * 11,
        "EUR": [8] + [None] * 9 + [2],
        "GBP": [3, 3],
        "CNY": [5],
    }
    facts_df = make_facts_df(
        spark, *(series(code, rates) for code, rates in rates_by_code.items())
    )
    bookings = [
        make_amount(4 * account_id + index, 0, code, account_id, account_id=account_id)
        for account_id in range(50)
        for index, code in enumerate(rates_by_code)
    ]
    risk_df = accounts.value_at_risk(make_df(spark, AMOUNTS, bookings), facts_df)
    assert max(get_shuffle_row_counts(risk_df)) <= len(bookings)
    assert rows(risk_df) == [
        (1, account_id, 20, 2.5 * account_id, 2.5 * account_id)
        for account_id in range(50)
    ]

"""Test the daily load, backfill and snapshot pipelines and their upstream fetch step."""

import json
from contextlib import nullcontext
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from ratemill import schemas
from ratemill.ingest import calendar
from ratemill.ingest.constraints import ConstraintError
from ratemill.plans import backfill, daily, snapshot
from ratemill.sources import fetch
from ratemill.sources.export import read_export
from ratemill.sources.keyed_table import KeyedTable
from ratemill.sources.landing import land_payloads, read_landed
from tests.builders import (
    make_currency,
    day,
    make_fact,
    make_df,
    make_payload,
    make_payloads_df,
    make_record,
    series,
    make_star_schema,
)
from tests.compare import column, rows


def make_feeds_df(spark, *feed_configs: dict):
    return make_df(
        spark,
        schemas.FEEDS,
        [{"feed_id": n} | row for n, row in enumerate(feed_configs, 1)],
    )


def make_backfill_window(spark, start_offset: int, end_offset: int):
    return calendar.resolve_backfill_windows(
        make_feeds_df(spark, {"backfill_start": day(start_offset)}), day(end_offset)
    )


def seed_warehouse(warehouse, *rate_series):
    facts_df, currencies_df = make_star_schema(warehouse.spark, *rate_series)
    warehouse.import_currencies(currencies_df)
    warehouse.import_facts(facts_df)


def test_window_defaults_and_overrides(spark):
    feeds_df = make_feeds_df(
        spark,
        {},
        {"backfill_years": 0},
        {"backfill_start": day(0), "backfill_end": day(6), "backfill_years": 9},
        {"backfill_start": day(101)},
        {"backfill_years": 2**31 - 1},
    )

    def count_days_by_feed(skip_weekends=False, **overrides):
        windows_df = calendar.resolve_backfill_windows(feeds_df, day(100), **overrides)
        calendar_df = calendar.build_calendar(windows_df, skip_weekends=skip_weekends)
        return dict(rows(calendar_df.groupBy("feed_id").count()))

    assert count_days_by_feed() == {1: 731, 2: 1, 3: 7}
    assert count_days_by_feed(skip_weekends=True)[3] == 5
    assert count_days_by_feed(years=1) == dict.fromkeys(range(1, 6), 366)
    assert set(count_days_by_feed(start=day(98)).values()) == {3}
    invalid_df = calendar.find_invalid_windows(
        calendar.resolve_backfill_windows(feeds_df, day(100))
    )
    assert rows(invalid_df, "feed_id") == [(4,), (5,)]


def test_daily_load_stores_valid_feeds_without_falling_back_to_older_payloads(
    spark, warehouse
):
    seed_warehouse(warehouse, series("USD", [80, 1]))
    payloads_df = make_payloads_df(
        spark,
        make_payload(9, 0, [make_record(rate=5)]),
        make_payload(
            2,
            1,
            [
                make_record(when=1, rate=7),
                make_record(when=1),
                make_record("EUR", 1),
                "junk",
            ],
        ),
        make_payload(3, 0, [make_record()], feed_id=2),
        make_payload(4, 1, None, feed_id=2, fetch_error="HTTP 503"),
        make_payload(5, 1, [], feed_id=3),
    )
    run = daily.run_daily_load(payloads_df, warehouse)
    assert rows(run.report) == [
        (1, day(1), "loaded", 2, 1, 1, 3),
        (2, day(1), "failed", 0, 0, 0, 0),
        (3, day(1), "no_rates", 0, 0, 0, 0),
    ]
    assert (run.feeds_not_loaded, run.facts_written, run.rows_exported) == (2, 2, 3)
    exported = rows(warehouse.read_export(), "rate", "pct_change")
    assert exported == [(80, None), (100, None), (100, 25)]
    quarantined = rows(warehouse.read_log("quarantine"), "batch_seq", "reject_reason")
    assert quarantined == [(2, "not_object"), (4, "fetch_error")]


def test_backfill_reports_every_day_and_deduplicates_repeated_rates(spark, warehouse):
    seed_warehouse(warehouse, series("USD", [100]), series("USD", [60], start=8))
    friday_records = [make_record(when=4, rate=120)]
    archive_df = make_payloads_df(
        spark,
        make_payload(1, 0, [make_record(rate=1)]),
        make_payload(2, 1, []),
        make_payload(3, 2, [make_record(when=2, Nominal="0")]),
        make_payload(4, 3, [make_record(when=3)]),
        make_payload(5, 3, None, fetch_error="timed out"),
        *(
            make_payload(day_offset + 2, day_offset, friday_records)
            for day_offset in (4, 5, 6)
        ),
    )
    run = backfill.run_backfill(
        make_backfill_window(spark, 0, 7), fetch.archive_source(archive_df), warehouse
    )
    assert column(run.days, "status", by="requested_date") == [
        *("present", "non_trading", "non_trading", "failed"),
        *("loaded", "loaded", "loaded", "failed"),
    ]
    assert rows(run.report) == [(1, True, 8, 1, 2, 2, 3, 2, True)]
    assert run.totals["days_loaded"] == run.rows_exported == 3
    assert column(warehouse.read_export(), "pct_change") == [None, 20, -50]


def test_restarted_backfill_requests_only_missing_days(spark, warehouse):
    archive_df = make_payloads_df(
        spark,
        *(make_payload(n, n, [make_record(when=n, rate=n + 1)]) for n in range(5)),
    )
    requested_dates = []

    def spy_source(requests_df):
        requested_dates.append(column(requests_df, "requested_date", by="feed_id"))
        return fetch.archive_source(archive_df)(requests_df)

    window_df = make_backfill_window(spark, 0, 4)
    runs = [
        backfill.run_backfill(
            backfill.slice_backfill_windows(window_df, 0, 2),
            spy_source,
            warehouse,
            export=False,
        ),
        backfill.run_backfill(window_df, spy_source, warehouse),
        backfill.run_backfill(window_df, spy_source, warehouse),
    ]
    assert requested_dates == [[day(0), day(1)], [day(2), day(3), day(4)], []]
    assert [run.rows_exported for run in runs] == [None, 5, None]
    assert column(warehouse.read_export(), "rate") == [1, 2, 3, 4, 5]


def test_backfill_skips_stored_days_after_interrupted_write(spark, warehouse):
    seed_warehouse(warehouse, series("USD", [1, 2]))
    staging_dir = Path(warehouse.facts.path, ".spark-staging-killed")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    Path(warehouse.facts.path, "rate_month=202401").rename(
        staging_dir / "rate_month=202401"
    )

    source = fetch.archive_source(
        make_payloads_df(spark, make_payload(1, 0, [make_record(rate=99)]))
    )
    run = backfill.run_backfill(make_backfill_window(spark, 0, 1), source, warehouse)
    assert (run.totals["days_present"], run.totals["days_loaded"]) == (2, 0)
    assert column(warehouse.facts.read(), "rate") == [1, 2]


@pytest.mark.parametrize(
    ("currencies", "facts", "rule"),
    [
        ([make_currency("TOOLONG")], series("TOOLONG", [1]), "code_length"),
        ([make_currency(nominal=0)], series("USD", [1]), "nominal_positive"),
        ([make_currency()], series("USD", [1]) + series("USD", [2]), "unique_key"),
        ([make_currency(), make_currency()], series("USD", [1]), "unique_key"),
        ([make_currency()], [make_fact("USD", 0, 1, rate_date=None)], "not_null"),
    ],
)
def test_invalid_snapshot_is_rejected_before_any_write(
    spark, warehouse, tmp_path, currencies, facts, rule
):
    make_df(spark, schemas.CURRENCIES, currencies).write.parquet(
        f"{tmp_path}/dim_currency"
    )
    make_df(spark, schemas.FACTS, facts).write.parquet(f"{tmp_path}/fact_rates")
    with pytest.raises(ConstraintError, match=rule):
        snapshot.restore_snapshot(str(tmp_path), warehouse)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("parts", [1, 3, 9])
def test_window_slices_cover_every_day_once_in_order(spark, parts):
    slices = (
        backfill.slice_backfill_windows(make_backfill_window(spark, 0, 6), i, parts)
        for i in range(parts)
    )
    days = [
        row
        for slice_df in slices
        for row in rows(calendar.build_calendar(slice_df), "requested_date")
    ]
    assert days == [(day(day_offset),) for day_offset in range(7)]


def test_write_error_aborts_backfill_before_export_and_report(
    spark, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(KeyedTable, "apply", raise_disk_full)
    source = fetch.archive_source(
        make_payloads_df(spark, make_payload(1, 0, [make_record()]))
    )
    with pytest.raises(OSError, match="disk full"):
        backfill.run_backfill(make_backfill_window(spark, 0, 0), source, warehouse)
    assert not Path(warehouse.export_path).exists()
    assert not Path(warehouse.root, "logs", "backfill_report").exists()


def test_snapshot_rounds_half_even_keeps_historical_names_and_drops_failed_feeds(
    spark, tmp_path
):
    archive_df = make_payloads_df(
        spark,
        make_payload(1, 0, [make_record(rate=1)]),
        make_payload(2, 1, [make_record(when=1, rate=200, CcyNm_EN="Before")]),
        make_payload(3, 2, [make_record(when=2, rate="200.0001", CcyNm_EN="After")]),
        make_payload(4, 2, [make_record(when=2)], feed_id=2),
        *(
            make_payload(4 + day_offset, day_offset, [], feed_id=3)
            for day_offset in (1, 2)
        ),
    )
    result = snapshot.build_snapshot(
        make_feeds_df(spark, {}, {}, {}),
        fetch.archive_source(archive_df),
        f"{tmp_path}/snapshot",
        today=day(2),
        days=2,
        live_export=f"{tmp_path}/live",
    )
    assert rows(result.report) == [
        (1, 0, 2, "complete"),
        (2, 1, 1, "failed"),
        (3, 0, 0, "failed"),
    ]
    assert (result.rows, result.feeds_failed) == (2, 2)
    live_df = read_export(spark, f"{tmp_path}/live", floats=True)
    assert rows(live_df, "rate", "name_en", "pct_change") == [
        (200.0, "Before", None),
        (200.0001, "After", 0.0),
    ]


def test_landing_round_trips_arbitrary_bodies(spark, tmp_path):
    # Edge-case bodies that a text format could corrupt.
    bodies = [
        None,
        "",
        "null",
        "a\r\nb\n\r",
        '"\\\x00',
        "\N{LINE SEPARATOR}Ўзбек 𝒜",
        " x" * 50_000,
    ]
    payloads_df = make_payloads_df(
        spark,
        *(make_payload(n, n % 2, body) for n, body in enumerate(bodies)),
        make_payload(-1, 0, None, requested_date=date(1500, 3, 1), fetch_error=""),
    )
    land_payloads(payloads_df, str(tmp_path))
    assert (tmp_path / "requested_date=2024-01-02").is_dir()
    assert rows(read_landed(spark, str(tmp_path)), *payloads_df.columns) == rows(
        payloads_df
    )


def test_custom_fetcher_is_called_once_per_request(spark, tmp_path):
    call_log_path = tmp_path / "calls.txt"

    def fetcher(request):
        with call_log_path.open("a") as log:
            log.write(f"{request['url']}\n")
        return "[]", None

    feeds_df = make_feeds_df(spark, {"url_template": "{date}"})
    requests_df = calendar.build_calendar(make_backfill_window(spark, 0, 9))
    collector = fetch.Collector(
        f"{tmp_path}/in", fetcher, parallel_requests=3, pause_seconds=0
    )
    assert collector.source(feeds_df)(requests_df).count() == 10
    assert sorted(call_log_path.read_text().split()) == [
        str(day(day_offset)) for day_offset in range(10)
    ]


def test_collector_rate_limits_records_failures_and_gives_retries_new_batch_seq(
    spark, tmp_path
):
    for day_offset in (0, 2):
        (tmp_path / f"{day(day_offset)}.json").write_text(
            json.dumps([make_record(when=day_offset)])
        )
    feeds_df = make_feeds_df(
        spark, {"url_template": "https://rates.invalid/{date}.json"}, {}
    )
    requests_df = calendar.build_calendar(
        calendar.resolve_backfill_windows(feeds_df, day(2), start=day(0))
    )

    def connect(host):
        return nullcontext(
            lambda request: ((tmp_path / request["url"][-15:]).read_text(), None)
        )

    collector = fetch.Collector(
        f"{tmp_path}/landing", pause_seconds=0.05, connect=connect
    )

    responses = collector.source(feeds_df)(requests_df).collect()
    successful_keys = [
        (row.feed_id, row.requested_date)
        for row in responses
        if row.fetch_error is None
    ]
    assert len(responses) == 6 and sorted(successful_keys) == [(1, day(0)), (1, day(2))]
    fetch_times = [
        row.fetched_at
        for row in sorted(responses, key=lambda row: row.batch_seq)
        if row.host
    ]
    assert all(
        later - earlier >= timedelta(seconds=0.05)
        for earlier, later in pairwise(fetch_times)
    )

    (tmp_path / f"{day(1)}.json").write_text("[]")
    retried_df = collector.source(feeds_df)(
        requests_df.filter("feed_id = 1 AND day(requested_date) = 2")
    )
    assert rows(retried_df, "body", "fetch_error") == [("[]", None)]
    assert (
        read_landed(spark, collector.landing).select("batch_seq").distinct().count()
        == 7
    )

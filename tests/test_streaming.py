"""Tests for the streaming jobs with late, duplicate and replayed input."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratemill import schemas
from ratemill.sources.keyed_table import KeyedTable
from ratemill.sources.landing import land_payloads, stream_landed
from ratemill.streaming import payloads, rates, runner
from tests.builders import (
    day,
    make_facts_df,
    make_payload,
    make_payloads_df,
    make_record,
    series,
    staged,
    make_staged_rates_df,
)
from tests.compare import column, rows


@pytest.fixture
def deliver_rates(spark, tmp_path):
    """Return a function that appends rows to a source folder and runs a streaming job on it."""

    def append_and_run(job, *new_rows):
        make_staged_rates_df(spark, *new_rows).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream = spark.readStream.schema(schemas.STAGED_RATES).parquet(
            f"{tmp_path}/inbox"
        )
        return job(stream, folder=f"{tmp_path}/job")

    return append_and_run


@pytest.fixture
def deliver_payloads(spark, tmp_path):
    """Return a function that writes payloads to the landing folder and runs a streaming job on it."""

    def append_and_run(job, *new_rows):
        land_payloads(make_payloads_df(spark, *new_rows), f"{tmp_path}/landing")
        return job(stream_landed(spark, f"{tmp_path}/landing"))

    return append_and_run


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that crashes between writing and committing a micro-batch, forcing a replay."""

    def drain_and_crash(stream, checkpoint, handle, **options):
        def handle_and_crash(*batch_args):
            handle(*batch_args)
            raise InterruptedError("stopped by the test")

        runner.drain(stream, checkpoint, handle_and_crash, **options)

    def run_with_crash(deliver, *args):
        with monkeypatch.context() as patch:
            patch.setattr(payloads, "drain", drain_and_crash)
            patch.setattr(rates, "drain", drain_and_crash)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                deliver(*args)

    return run_with_crash


def test_highest_batch_seq_wins_when_payloads_land_out_of_order(
    warehouse, deliver_payloads, crashing
):
    job = partial(
        payloads.load_warehouse, warehouse=warehouse, checkpoint=f"{warehouse.root}/at"
    )
    crashing(
        deliver_payloads,
        job,
        make_payload(9, 1, [make_record(when=1, rate=110, CcyNm_EN="New"), 3]),
    )
    assert not Path(warehouse.export_path).exists()
    assert (
        deliver_payloads(
            job, make_payload(5, 1, [make_record(when=1, rate=1), make_record(when=0)])
        )
        == 2
    )
    exported = rows(warehouse.read_export(), "rate", "name_en", "pct_change")
    assert exported == [(100, "New", None), (110, "New", 10)]
    assert warehouse.read_log("quarantine").count() == 1


def test_rates_are_deduplicated_across_batches(tmp_path, deliver_payloads, crashing):
    job = partial(payloads.pass_distinct_rates, folder=f"{tmp_path}/job")
    crashing(deliver_payloads, job, make_payload(1, 0, [make_record(), make_record()]))
    late_payload = make_payload(
        2,
        400,
        [
            make_record(rate=" 1e2", CcyNm_EN="Other"),
            make_record(rate=101),
            make_record("usd"),
        ],
    )
    emitted = rows(deliver_payloads(job, late_payload), "currency_code", "rate")
    assert emitted == [("USD", 100), ("USD", 101), ("usd", 100)]


def test_feed_health_counts_late_and_replayed_payloads_exactly_once(
    tmp_path, deliver_payloads, crashing
):
    job = partial(payloads.monitor_feed_health, folder=f"{tmp_path}/job")
    crashing(
        deliver_payloads, job, make_payload(1, 0, "[]"), make_payload(2, 400, '["ж"]')
    )
    late_payloads = (
        make_payload(3, 0, "[]", fetch_error="HTTP 504"),
        make_payload(4, 0, None),
        make_payload(5, 0, "[]x"),
    )
    assert rows(deliver_payloads(job, *late_payloads)) == [
        (1, day(0), 4, 1, 2, 1, 7),
        (1, day(400), 1, 0, 0, 0, 6),
    ]


def test_late_rate_recomputes_next_change_in_another_month(deliver_rates):
    job = rates.keep_daily_changes
    columns = ("rate_per_unit", "pct_change")
    before_df = deliver_rates(
        job, staged(5, 0, "USD", 0, 100), staged(5, 1, "USD", 200, 150)
    )
    assert rows(before_df, *columns) == [(100, None), (150, 50)]
    after_df = deliver_rates(
        job, staged(1, 0, "USD", 1, 120), staged(1, 1, "USD", 0, 7)
    )
    assert rows(after_df, *columns) == [(100, None), (120, 20), (150, 25)]


def test_batch_reads_only_affected_and_neighbouring_partitions(deliver_rates, tmp_path):
    job = rates.keep_daily_changes
    prices = {0: 1, 40: 100, 200: 150, 300: 300}
    deliver_rates(
        job,
        *(
            staged(1, day_offset, "USD", day_offset, price)
            for day_offset, price in prices.items()
        ),
    )
    for month in (202401, 202410):
        for file in (tmp_path / f"job/changes/rate_month={month}").glob("*.parquet"):
            file.write_bytes(b"overwritten by the test")
    deliver_rates(job, staged(2, 0, "USD", 100, 120))
    for month in (202401, 202410):
        (tmp_path / f"job/changes/rate_month={month}").rename(tmp_path / str(month))
    assert column(deliver_rates(job), "pct_change") == [9900, 20, 25]


def test_replay_recomputes_next_change_after_partial_write(deliver_rates, monkeypatch):
    job = rates.keep_daily_changes
    original_append = KeyedTable._append
    deliver_rates(job, staged(1, 0, "USD", 2, 150))

    def fail_before_corrections(table, df, name="part", *args):
        if name != "part" and table.path.endswith("changes"):
            raise InterruptedError("stopped by the test")
        return original_append(table, df, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "_append", fail_before_corrections)
        deliver_rates(job, staged(2, 0, "USD", 1, 100))
    assert column(deliver_rates(job), "pct_change") == [None, 50]


def test_replay_respects_batch_size_limit(spark, tmp_path):
    batch_sizes = []

    def job(stream):
        runner.drain(
            stream,
            f"{tmp_path}/at",
            lambda batch_df, *_: batch_sizes.append(batch_df.count()),
        )

    runner.replay(
        spark.range(40), "id", f"{tmp_path}/inbox", job, instalments=1, batch_bytes=1
    )
    assert sum(batch_sizes) == 40 and len(batch_sizes) == len(
        list(tmp_path.glob("inbox/*.parquet"))
    )


def test_kpi_card_applies_late_previous_rate_and_ignores_stale_correction(
    deliver_rates,
):
    job = rates.keep_latest_rates
    columns = ("currency_code", "rate_per_unit", "pct_change", "color")
    initial_rates = (
        staged(5, 0, "USD", 0, 100),
        staged(5, 1, "USD", 9, 150),
        staged(5, 2, "EUR", 9, 3),
    )
    expected_cards = [("EUR", 3, None, "#F2A93B"), ("USD", 150, 50, "#2ECC71")]
    assert rows(deliver_rates(job, *initial_rates), *columns) == expected_cards
    after_df = deliver_rates(
        job, staged(1, 0, "USD", 8, 200), staged(1, 1, "USD", 9, 7)
    )
    assert rows(after_df, *columns) == [expected_cards[0], ("USD", 150, -25, "#E15554")]


def test_large_move_alerts_exactly_once(spark, deliver_rates, crashing):
    job = partial(
        rates.raise_move_alerts,
        facts=make_facts_df(spark, series("USD", [100, 200, 0])),
    )
    at_threshold = staged(1, 0, "USD", 1, 95)
    crashing(
        deliver_rates,
        job,
        at_threshold,
        at_threshold,
        staged(1, 1, "USD", 1, "104.9999"),
    )
    without_baseline = staged(2, 0, "USD", 0, 1), staged(2, 1, "USD", 3, 1)
    alerts_df = deliver_rates(
        job, at_threshold, *without_baseline, staged(2, 2, "USD", 2, 300)
    )
    assert rows(alerts_df, "load_seq", "pos", "baseline_date", "move_pct") == [
        (1, 0, day(0), -5),
        (2, 2, day(1), 50),
    ]

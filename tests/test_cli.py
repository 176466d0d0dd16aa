"""End-to-end CLI tests that run commands in operational order against file-backed feeds."""

import json
import shlex
from contextlib import nullcontext

import pytest

from ratemill import cli
from ratemill.sources.export import read_export
from tests.builders import day, make_record, staged, write_tables
from tests.compare import column, rows

FEED_ARGS = "--feeds @/feeds.parquet --landing @/landing --pause 0"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing '@' with the test's temp directory."""
    for day_offset in range(4):
        (tmp_path / f"{day(day_offset)}.json").write_text(
            json.dumps([make_record(when=day_offset, rate=2**day_offset)])
        )
    write_tables(
        tmp_path,
        feeds=[{"feed_id": 1, "url_template": "https://rates.invalid/{date}.json"}],
        selections=[{"selection_id": 1, "feed_id": 1}],
        staged_rates=[staged(1, 0, "EUR", 0, 9)],
    )

    def fetch_from_file(request):
        return (tmp_path / request["url"].rpartition("/")[2]).read_text(), None

    def run_command(command: str) -> int:
        argv = [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
        return cli.main(argv, spark, connect=lambda host: nullcontext(fetch_from_file))

    return run_command


def test_backfill_then_daily_then_sql(spark, run, tmp_path):
    window_args = f"--start {day(0)} --today {day(2)} --instalments 2"
    assert run(f"backfill --warehouse @/w {FEED_ARGS} {window_args}") == 0
    assert column(spark.read.parquet(f"{tmp_path}/w/serving"), "rate") == [1, 2, 4]
    assert run(f"daily --warehouse @/w {FEED_ARGS} --today {day(3)}") == 0
    assert run(f"daily --warehouse @/w {FEED_ARGS} --today {day(4)} --offline") == 1
    query = "SELECT sum(pct_change), (SELECT count(*) FROM fact_rates) FROM v_rates_with_change"
    assert run(f"sql '{query}' --warehouse @/w --out @/answer") == 0
    assert rows(spark.read.parquet(f"{tmp_path}/answer")) == [(300, 4)]


def test_undated_daily_run_succeeds_on_non_trading_day(spark, run, tmp_path):
    (tmp_path / f"{day(5)}.json").write_text("[]")
    (tmp_path / ".json").write_text(json.dumps([make_record(when=4, rate=16)]))
    assert run(f"daily --warehouse @/w {FEED_ARGS} --today {day(5)}") == 1
    assert run(f"daily --warehouse @/w {FEED_ARGS} --today {day(5)} --undated") == 0
    assert rows(spark.read.parquet(f"{tmp_path}/w/serving"), "rate_date", "rate") == [
        (day(4), 16)
    ]
    assert (
        run("store --staged @/staged_rates.parquet --warehouse @/w --refresh-export")
        == 0
    )
    assert run("compact --warehouse @/w") == 0
    assert column(read_export(spark, f"{tmp_path}/w/serving"), "rate") == [9, 16]


def test_named_query_prints_results(run, capsys):
    assert run("query orphan_rates --data @") == 0
    assert "EUR" in capsys.readouterr().out


def test_reversed_date_range_is_rejected_before_any_write(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"backfill --warehouse @/w {FEED_ARGS} --start {day(2)} --end {day(1)}")
    assert "starts after its end" in capsys.readouterr().err
    assert not (tmp_path / "w").exists()


def test_export_of_missing_warehouse_fails_without_writing(run, tmp_path):
    with pytest.raises(SystemExit, match="No rates are stored"):
        run("export --warehouse @/typo")
    assert not (tmp_path / "typo").exists()

"""Ingest steps as named queries: each reads the tables in `data_dir` and returns its result."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratemill.ingest import calendar, constraints, parsing, trends
from ratemill.schemas import REQUEST_KEY
from ratemill.sources import fetch
from ratemill.sources.files import write_dataset
from ratemill.sources.landing import land_payloads, read_landed
from ratemill.sources.scratch import materialize, new_scratch_path
from ratemill.sources.tables import (
    read_currencies,
    read_facts,
    read_feeds,
    read_payloads,
    read_staged_rates,
)

log = logging.getLogger(__name__)


def parse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid payload records into typed rates, normalized to a per-unit price."""
    return parsing.filter_valid_rates(
        parsing.parse_records(read_payloads(spark, data_dir))
    )


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed record with its raw JSON and the first field that failed."""
    records = parsing.parse_records(read_payloads(spark, data_dir), with_raw=True)
    return materialize(parsing.filter_rejected_records(records), "quarantine")


def reject_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per feed, day and reason, with their current and previous share."""
    return trends.reject_trends(parsing.parse_records(read_payloads(spark, data_dir)))


def payload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payload as a fetch error, bad body, empty, all rejected, repeat or fresh."""
    return parsing.classify_payloads(
        parsing.parse_records(read_payloads(spark, data_dir))
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the payloads as text files and return the valid rates in each feed's latest payload."""
    landing_path = new_scratch_path(spark, "landing")
    land_payloads(read_payloads(spark, data_dir), landing_path)
    latest_payloads = parsing.get_latest_payloads(read_landed(spark, landing_path))
    return parsing.filter_valid_rates(parsing.parse_records(latest_payloads))


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in each feed's backfill window, and report feeds with an invalid window."""
    windows = backfill_windows(spark, data_dir)
    report_path = new_scratch_path(spark, "invalid-windows")
    if invalid_count := write_dataset(
        calendar.find_invalid_windows(windows), report_path
    ):
        log.warning(
            "%d feeds have an invalid backfill window; they are in %s",
            invalid_count,
            report_path,
        )
    return calendar.build_calendar(windows)


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in each feed's backfill window that have no stored rates."""
    days = calendar.build_calendar(backfill_windows(spark, data_dir))
    return calendar.get_pending_days(
        days, calendar.get_loaded_days(read_facts(spark, data_dir))
    )


def fetch_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land every pending day, replaying responses from the payload archive."""
    collector = fetch.build_replay_collector(
        spark, new_scratch_path(spark, "landing"), fetch.recorded_fetcher
    )
    landed = _fetch_pending(spark, data_dir, collector)
    return landed.select(*REQUEST_KEY, "url", "body", "fetch_error")


def paced_host_fetch(
    spark: SparkSession, data_dir: str, pause_seconds: float = fetch.PAUSE_SECONDS
) -> DataFrame:
    """Replay a backfill's requests over one connection per host, and report the load per host."""
    collector = fetch.build_replay_collector(
        spark, new_scratch_path(spark, "landing"), pause_seconds=pause_seconds
    )
    return fetch.summarize_by_host(_fetch_pending(spark, data_dir, collector))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each warehouse constraint, per feed."""
    staged = read_staged_rates(spark, data_dir)
    violations = materialize(constraints.count_violations(staged), "violations")
    log.info(
        "Constraint check %s",
        "passed" if constraints.has_no_violations(violations) else "failed",
    )
    return violations


def orphan_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged series whose currency is missing from the stored dimension table."""
    staged = read_staged_rates(spark, data_dir)
    return constraints.find_orphans(staged, read_currencies(spark, data_dir))


def backfill_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    years: int | None = None,
    today: date | None = None,
) -> DataFrame:
    """Return each feed's backfill window; `today` defaults to the latest archived request date."""
    return calendar.resolve_backfill_windows(
        read_feeds(spark, data_dir),
        today or calendar.latest_requested_date(read_payloads(spark, data_dir)),
        start=start,
        end=end,
        years=years,
    )


def _fetch_pending(
    spark: SparkSession, data_dir: str, collector: fetch.Collector
) -> DataFrame:
    requests = fetch.with_urls(
        pending_dates(spark, data_dir), read_feeds(spark, data_dir)
    )
    collector.fetch(
        fetch.with_recorded_answers(requests, read_payloads(spark, data_dir))
    )
    return read_landed(spark, collector.landing)

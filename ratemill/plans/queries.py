"""Batch jobs exposed as named queries.

Each query runs its job on the tables in `data_dir` and returns the job's output. The input is
never modified: the job writes to a new directory under `spark.checkpoint.dir`.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from ratemill.analytics.serving import VIEW_NAME, build_sorted_serving_rows
from ratemill.concurrency import run_concurrently
from ratemill.ingest import calendar
from ratemill.ingest.parsing import classify_payloads, parse_records
from ratemill.ingest.queries import backfill_windows
from ratemill.plans import backfill, daily, loading, pages, snapshot
from ratemill.sources import fetch
from ratemill.sources.export import read_export, write_export
from ratemill.sources.fetch import archive_source
from ratemill.sources.scratch import materialize, new_scratch_path
from ratemill.sources.tables import (
    read_currencies,
    read_facts,
    read_feeds,
    read_payloads,
    read_selections,
    read_staged_rates,
    read_star_schema,
)
from ratemill.sources.warehouse import Warehouse


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on each feed's latest payload and return the export."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    daily.run_daily_load(read_payloads(spark, data_dir), warehouse)
    return warehouse.read_export()


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and return each feed's outcome and written and exported row counts."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return daily.run_daily_load(read_payloads(spark, data_dir), warehouse).report


def fetch_latest_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's latest publication as of last Sunday and today, and return both reports.

    Today is the latest requested date in the archive, and responses are replayed from the archive.
    """
    feeds = read_feeds(spark, data_dir)
    payloads = read_payloads(spark, data_dir)
    today = payloads.agg(F.max("requested_date")).first()[0]
    if today is None:
        return spark.createDataFrame([], daily.LATEST_REPORT_SCHEMA)
    warehouse = create_seeded_warehouse(spark, data_dir)
    collector = fetch.build_replay_collector(
        spark, new_scratch_path(spark, "landing"), fetch.recorded_fetcher
    )
    reports = []
    for run_date in (today - timedelta(days=today.isoweekday()), today):
        undated_requests = fetch.undated_requests(feeds, run_date)
        requests = fetch.with_latest_answers(undated_requests, payloads, run_date)
        reports.append(daily.run_latest_load(requests, collector, warehouse))
    return reduce(DataFrame.unionByName, reports)


def backfill_load(
    spark: SparkSession, data_dir: str, **window_args: date | int
) -> DataFrame:
    """Backfill each feed's window from the archive and return the serving rows.

    `window_args` (`start`, `end`, `years` and `today`) are passed to `backfill_windows`.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    archive = archive_source(read_payloads(spark, data_dir))
    run = backfill.run_backfill(
        backfill_windows(spark, data_dir, **window_args), archive, warehouse
    )
    return (
        warehouse.serving_rows()
        if run.rows_exported is None
        else warehouse.read_export()
    )


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill: write each day's status and return the counters per feed."""
    windows = backfill_windows(spark, data_dir)
    days = calendar.build_calendar(windows)
    existing_days = calendar.get_loaded_days(read_facts(spark, data_dir))
    archive = archive_source(read_payloads(spark, data_dir))
    outcomes = classify_payloads(
        parse_records(archive(calendar.get_pending_days(days, existing_days)))
    )
    day_statuses = materialize(
        calendar.classify_days(days, existing_days, outcomes), "backfill-days"
    )
    return calendar.count_days_by_status(windows, day_statuses, existing_days)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first half of each window, rerun on the full window and report on both runs."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    windows = backfill_windows(spark, data_dir)
    archive = archive_source(read_payloads(spark, data_dir))
    first_half = backfill.slice_backfill_windows(windows, 0, parts=2)
    first_run = backfill.run_backfill(first_half, archive, warehouse, export=False)
    second_run = backfill.run_backfill(
        windows, archive, Warehouse(spark, warehouse.root)
    )
    return backfill.resume_report(first_run, second_run, warehouse.facts.read_all())


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full payload archive into an empty warehouse and return its first export."""
    warehouse = create_empty_warehouse(spark)
    loading.rebuild_warehouse(read_payloads(spark, data_dir), warehouse)
    return warehouse.read_export()


def trailing_snapshot(
    spark: SparkSession,
    data_dir: str,
    days: int = snapshot.DEFAULT_DAYS,
    today: date | None = None,
) -> DataFrame:
    """Return serving rows for the archive's last `days` days, built without a warehouse."""
    folder = _build_archive_snapshot(
        spark, data_dir, days, today, new_scratch_path(spark, "live-export")
    )
    return read_export(spark, f"{folder}/serving", floats=True)


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the 30-day snapshot into a new warehouse twice and return the stored rates."""
    folder = _build_archive_snapshot(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    snapshot.restore_snapshot(folder, warehouse)
    snapshot.restore_snapshot(folder, warehouse)
    return warehouse.rates()


def selective_fact_scan(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 2, 15),
    code: str = "USD",
    start: date = date(2023, 11, 15),
    end: date = date(2024, 2, 15),
) -> DataFrame:
    """Import the facts, then look up all rates on `day` and `code` rates from `start` to `end`."""
    warehouse = create_empty_warehouse(spark)
    warehouse.import_facts(read_facts(spark, data_dir), trusted=True)
    one_date = warehouse.facts_between(day, day)
    currency_range = warehouse.facts_between(start, end, code)
    return one_date.select(lit("one_date").alias("lookup"), "*").unionByName(
        currency_range.select(lit("currency_range").alias("lookup"), "*")
    )


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving view with decimal measures and read it back."""
    return _export_and_read(spark, data_dir, floats=False)


def typed_serving_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving view with floating-point measures and read it as a dashboard does."""
    return _export_and_read(spark, data_dir, floats=True)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard pages and return row and currency counts per page and selection."""
    serving = build_sorted_serving_rows(*read_star_schema(spark, data_dir))
    selections = read_selections(spark, data_dir)
    page_dfs = pages.refresh_dashboard(
        serving, selections, new_scratch_path(spark, "dashboard")
    )
    return pages.page_sizes(page_dfs)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the currency dimension and facts in `data_dir`."""
    return _seed_warehouse(create_empty_warehouse(spark), data_dir)


def _seed_warehouse(warehouse: Warehouse, data_dir: str) -> Warehouse:
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: warehouse.import_currencies(
            read_currencies(spark, data_dir), trusted=True
        ),
        lambda: warehouse.import_facts(read_facts(spark, data_dir), trusted=True),
    )
    return warehouse


def _build_archive_snapshot(
    spark: SparkSession,
    data_dir: str,
    days: int = snapshot.DEFAULT_DAYS,
    today: date | None = None,
    live_export: str | None = None,
) -> str:
    """Snapshot the archive, by default up to its latest requested date, and return the path."""
    payloads = read_payloads(spark, data_dir)
    end_date = lit(today or calendar.latest_requested_date(payloads))
    source = archive_source(
        payloads.filter(col("requested_date") > date_sub(end_date, days))
    )
    feeds = payloads.select("feed_id").distinct()
    folder = new_scratch_path(spark, "snapshot")
    snapshot.build_snapshot(
        feeds, source, folder, today=end_date, days=days, live_export=live_export
    )
    return folder


def _export_and_read(spark: SparkSession, data_dir: str, *, floats: bool) -> DataFrame:
    path = new_scratch_path(spark, "export")
    write_export(
        build_sorted_serving_rows(*read_star_schema(spark, data_dir)),
        path,
        floats=floats,
    )
    return read_export(spark, path, floats=floats)

"""Backfill job: load the days in each feed's window that are missing from the warehouse.

The job keeps no checkpoint. Completed days are derived from the stored facts, so an interrupted
run can be resumed by rerunning it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    floor,
    lit,
)

from ratemill.ingest import calendar
from ratemill.plans.loading import control_totals, load_payloads
from ratemill.schemas import CALENDAR_ORDER
from ratemill.sources.fetch import PayloadSource
from ratemill.sources.scratch import Scratch
from ratemill.sources.warehouse import Warehouse, new_run_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillRun:
    """Result of a backfill: per-day statuses, per-feed counters, totals and exported row count.

    `rows_exported` is None if nothing was exported.
    """

    days: DataFrame
    report: DataFrame
    totals: dict[str, int]
    rows_exported: int | None


def run_backfill(
    windows: DataFrame,
    source: PayloadSource,
    warehouse: Warehouse,
    *,
    skip_weekends: bool = False,
    export: bool = True,
) -> BackfillRun:
    """Fetch the pending days in `windows` from `source` and store them in a single merge.

    `windows` is the output of `calendar.resolve_backfill_windows`. Failed days and invalid windows
    are counted and skipped; a write error fails the job. If `export` is True, the export is
    rewritten when any day was loaded or a feed previously had no facts.
    """
    run_id = new_run_id()
    warehouse.bootstrap()
    with Scratch(warehouse.spark) as scratch:
        existing_days = scratch.hold(calendar.get_loaded_days(warehouse.facts.keys()))
        calendar_days = calendar.build_calendar(windows, skip_weekends=skip_weekends)
        payloads = source(calendar.get_pending_days(calendar_days, existing_days))
        load_result = load_payloads(
            payloads, warehouse, CALENDAR_ORDER, scratch, run_id
        )

        day_statuses = calendar.classify_days(
            calendar_days, existing_days, load_result.outcomes
        )
        day_statuses = warehouse.write_log("backfill_days", run_id, day_statuses)
        report = calendar.count_days_by_status(windows, day_statuses, existing_days)
        report = warehouse.write_log("backfill_report", run_id, report)

    totals = _sum_counters(report)
    log.info("Backfill %s: %s", run_id, totals)
    if totals["windows_refused"]:
        log.warning(
            "Refused %d windows that start after their end", totals["windows_refused"]
        )
    warehouse.refresh_catalog()
    rows_exported = warehouse.export() if export and totals["exports_due"] else None
    return BackfillRun(day_statuses, report, totals, rows_exported)


def run_backfill_in_chunks(
    windows: DataFrame,
    source: PayloadSource,
    warehouse: Warehouse,
    num_chunks: int,
    *,
    skip_weekends: bool = False,
) -> list[BackfillRun]:
    """Backfill the valid windows in chronological chunks and export once at the end.

    A run stores nothing until all its requests complete, and fetching years of rates takes hours.
    With chunking, an interruption loses only the chunk in progress.
    """
    chunks = (
        slice_backfill_windows(windows, index, num_chunks)
        for index in range(num_chunks)
    )
    runs = [
        run_backfill(
            chunk, source, warehouse, skip_weekends=skip_weekends, export=False
        )
        for chunk in chunks
    ]
    if any(run.totals["exports_due"] for run in runs):
        warehouse.export()
    return runs


def slice_backfill_windows(windows: DataFrame, index: int, parts: int) -> DataFrame:
    """Split each valid window into `parts` slices and return the slice at zero-based `index`.

    Slice boundaries are rounded down.
    """
    num_days = (datediff("window_end", "window_start") + 1).cast("long")
    start, stop = (
        floor(num_days * bound / parts).cast("int") for bound in (index, index + 1)
    )
    return windows.filter(col("window_valid") & (start < stop)).withColumns(
        {
            "window_start": date_add("window_start", start),
            "window_end": date_add("window_start", stop - 1),
        }
    )


def resume_report(
    first_run: BackfillRun, second_run: BackfillRun, facts: DataFrame
) -> DataFrame:
    """Return the day counts of a run and its rerun, and control totals, for each valid window."""
    first_counts = first_run.report.select(
        "feed_id", col("days_loaded").alias("loaded_first")
    )
    return (
        second_run.report.filter("window_valid")
        .join(first_counts, "feed_id", "left")
        .join(control_totals(facts), "feed_id", "left")
        .select(
            "feed_id",
            "loaded_first",
            col("days_present").alias("present_second"),
            col("days_loaded").alias("loaded_second"),
            "fact_rows",
            "rate_sum",
        )
        .fillna(0)
    )


def _sum_counters(report: DataFrame) -> dict[str, int]:
    counter_columns = [name for name in report.columns if name.startswith("days_")]
    totals = report.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counter_columns),
        count_if(~col("window_valid")).alias("windows_refused"),
        count_if("export_due").alias("exports_due"),
    )
    return totals.first().asDict()

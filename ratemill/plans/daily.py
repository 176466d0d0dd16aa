"""Daily job: load each feed's latest publication and refresh the export."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from ratemill.ingest.parsing import FAILED_OUTCOMES, get_latest_payloads
from ratemill.plans.loading import LoadResult, control_totals, load_payloads
from ratemill.schemas import ARRIVAL_ORDER, REQUEST_KEY
from ratemill.sources.fetch import Collector
from ratemill.sources.scratch import Scratch
from ratemill.sources.warehouse import Warehouse, new_run_id

log = logging.getLogger(__name__)

LATEST_REPORT_SCHEMA = (
    "feed_id bigint, run_date date, outcome string, published_date date, "
    "fact_rows bigint, rate_sum decimal(28,4)"
)


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run: its totals and a `report` with one row per feed."""

    report: DataFrame
    feeds_loaded: int
    feeds_not_loaded: int
    facts_written: int
    rows_exported: int


def run_daily_load(payloads: DataFrame, warehouse: Warehouse) -> DailyRun:
    """Load the latest payload for each feed. The load is idempotent.

    A feed whose latest payload failed or has no valid rates is left unchanged and does not block
    other feeds. There is no fallback to an older payload, since that would hide the outage.
    """
    run_id = new_run_id()
    warehouse.bootstrap()
    with Scratch(warehouse.spark) as scratch:
        result = load_payloads(
            get_latest_payloads(payloads), warehouse, ARRIVAL_ORDER, scratch, run_id
        )
        rows_exported = warehouse.publish()
        report = _build_feed_report(result, warehouse.read_export())
        report = warehouse.write_log("daily_report", run_id, report)
    is_loaded = col("outcome") == "loaded"
    feeds_loaded, not_loaded = report.agg(
        count_if(is_loaded), count_if(~is_loaded)
    ).first()
    if not_loaded:
        log.warning(
            "%d feeds were not loaded; see the log daily_report of %s",
            not_loaded,
            run_id,
        )
    return DailyRun(
        report, feeds_loaded, not_loaded, result.stored.facts.written, rows_exported
    )


def run_latest_load(
    requests: DataFrame, collector: Collector, warehouse: Warehouse
) -> DataFrame:
    """Send `requests`, load the responses and return a report with `LATEST_REPORT_SCHEMA`.

    `requests` comes from `fetch.undated_requests`. On a non-business day a feed returns its most
    recent publication, so the run still succeeds and picks up a day the previous run missed. The
    export is refreshed if any rate was loaded.
    """
    run_id = new_run_id()
    warehouse.bootstrap()
    payloads = collector.answers(requests)
    with Scratch(warehouse.spark) as scratch:
        result = load_payloads(payloads, warehouse, ARRIVAL_ORDER, scratch, run_id)
        if result.stored.facts.written:
            warehouse.publish()
        report = result.outcomes.select(
            "feed_id",
            col("requested_date").alias("run_date"),
            _feed_outcome().alias("outcome"),
            "published_date",
        ).join(control_totals(warehouse.facts.read_all()), "feed_id", "left")
        return warehouse.write_log("latest_report", run_id, report.fillna(0))


def _feed_outcome() -> Column:
    return (
        when(col("outcome").isin(*FAILED_OUTCOMES), "failed")
        .when(col("valid_records") == 0, "no_rates")
        .otherwise("loaded")
    )


def _build_feed_report(result: LoadResult, export: DataFrame) -> DataFrame:
    """Return each feed's outcome and its written and exported row counts.

    The outcome is 'loaded', 'no_rates' or 'failed'.
    """
    is_insert = col("outcome") == "inserted"
    currency_counts = result.stored.currencies.rows.groupBy("feed_id").agg(
        count("*").alias("currencies_written")
    )
    fact_counts = result.stored.facts.rows.groupBy("feed_id").agg(
        count_if(is_insert).alias("facts_inserted"),
        count_if(~is_insert).alias("facts_replaced"),
    )
    export_counts = export.groupBy("feed_id").agg(count("*").alias("rows_exported"))
    return (
        result.outcomes.select(*REQUEST_KEY, _feed_outcome().alias("outcome"))
        .join(currency_counts, "feed_id", "left")
        .join(fact_counts, "feed_id", "left")
        .join(export_counts, "feed_id", "left")
        .fillna(0)
    )

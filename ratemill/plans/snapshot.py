"""Build a snapshot of recent days without a warehouse, and restore a warehouse from a snapshot.

<folder>/serving/       serving rows with floating-point measures
<folder>/dim_currency/  currency dimension extract
<folder>/fact_rates/    fact extract with decimal measures
<folder>/report/        outcome per feed
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lag, lit, when

from ratemill.concurrency import run_concurrently
from ratemill.functions.money import percent_of
from ratemill.ingest.calendar import build_calendar
from ratemill.ingest.constraints import require_currencies
from ratemill.ingest.parsing import (
    FAILED_OUTCOMES,
    classify_payloads,
    parse_records,
    filter_valid_rates,
)
from ratemill.operators.merge import latest_per_key
from ratemill.operators.series import series_window
from ratemill.operators.skew import lookup_join
from ratemill.schemas import (
    CALENDAR_ORDER,
    CURRENCIES,
    FACT_KEY,
    FACTS,
    PERCENT,
    SERIES_KEY,
)
from ratemill.sources.export import read_export, write_export
from ratemill.sources.fetch import PayloadSource
from ratemill.sources.files import write_and_read, write_dataset
from ratemill.sources.scratch import Scratch
from ratemill.sources.warehouse import Warehouse, compare_rates

log = logging.getLogger(__name__)

DEFAULT_DAYS = 30


@dataclass(frozen=True)
class Snapshot:
    """Result of writing a snapshot: its totals and a `report` with one row per feed."""

    report: DataFrame
    rows: int
    feeds_failed: int


def build_snapshot(
    feeds: DataFrame,
    source: PayloadSource,
    folder: str,
    *,
    today: date | Column,
    days: int = DEFAULT_DAYS,
    live_export: str | None = None,
) -> Snapshot:
    """Write the `days` days ending on `today` to `folder`, and to `live_export` if given.

    A feed with any failed day is excluded entirely, because the change across a gap would look
    like a one-day change. If no feeds remain, the live export is left unchanged.
    """
    if days < 1:
        raise ValueError(f"A snapshot needs at least one day, not {days}")
    windows = feeds.select(
        "feed_id", lit(today).cast("date").alias("window_end")
    ).withColumns(
        {"window_start": date_sub("window_end", days - 1), "window_valid": lit(True)}
    )
    with Scratch(feeds.sparkSession) as scratch:
        records = scratch.hold(
            parse_records(source(build_calendar(windows).drop("is_weekend")))
        )
        report = write_and_read(
            _build_feed_report(feeds, records, days), f"{folder}/report"
        )
        failed_feed_ids = report.filter(col("outcome") == "failed").select("feed_id")
        valid_rates = lookup_join(
            filter_valid_rates(records),
            failed_feed_ids,
            "feed_id",
            "left_anti",
            split_by=CALENDAR_ORDER,
        )
        rates = scratch.hold(latest_per_key(valid_rates, FACT_KEY, CALENDAR_ORDER))

        currencies = latest_per_key(rates, SERIES_KEY, CALENDAR_ORDER).select(
            *CURRENCIES.names
        )
        serving = snapshot_rows(rates)
        row_count, feeds_failed, *_ = run_concurrently(
            feeds.sparkSession,
            lambda: write_export(serving, f"{folder}/serving", floats=True),
            failed_feed_ids.count,
            lambda: write_dataset(currencies, f"{folder}/dim_currency"),
            lambda: write_dataset(rates.select(*FACTS.names), f"{folder}/fact_rates"),
        )
        if live_export and row_count:
            exported = read_export(feeds.sparkSession, f"{folder}/serving", floats=True)
            write_export(exported, live_export, floats=True)

    if feeds_failed:
        log.warning(
            "%d feeds had a failed day or no data; see %s/report", feeds_failed, folder
        )
    return Snapshot(report, row_count, feeds_failed)


def snapshot_rows(rates: DataFrame) -> DataFrame:
    """Build serving rows directly from deduplicated rates.

    Unlike the warehouse view, each row keeps its own currency names and rounding is half-even. The
    window runs on data range-partitioned by series, which leaves the rows in export order.
    """
    prev_rate = col("prev_rate_per_unit")
    pct_change = percent_of(
        col("rate_per_unit") - prev_rate, prev_rate, PERCENT.scale, half_even=True
    )
    return (
        rates.repartitionByRange(*SERIES_KEY)
        .withColumn("prev_rate_per_unit", lag("rate_per_unit").over(series_window()))
        .withColumn("pct_change", pct_change)
    )


def restore_snapshot(folder: str, warehouse: Warehouse) -> int:
    """Idempotently upsert a snapshot's extracts and return the number of facts written.

    Nothing is written if a row violates a constraint, a key is duplicated or a fact references a
    missing currency.
    """
    reader = warehouse.spark.read
    currencies = reader.schema(CURRENCIES).parquet(f"{folder}/dim_currency")
    facts = reader.schema(FACTS).parquet(f"{folder}/fact_rates")
    require_currencies(facts, currencies)
    with Scratch(warehouse.spark) as scratch:
        currency_changes, fact_changes = run_concurrently(
            warehouse.spark,
            lambda: compare_rates(warehouse.currencies, currencies, (), scratch),
            lambda: compare_rates(warehouse.facts, facts, (), scratch),
        )
        warehouse.bootstrap()
        warehouse.currencies.apply(currency_changes)
        warehouse.facts.apply(fact_changes)
    warehouse.refresh_catalog()
    return fact_changes.written


def _build_feed_report(feeds: DataFrame, records: DataFrame, days: int) -> DataFrame:
    """Return each feed's count of failed or missing days, valid record count and `outcome`."""
    success_counts = (
        classify_payloads(records)
        .filter(~col("outcome").isin(*FAILED_OUTCOMES))
        .groupBy("feed_id")
        .agg(count("*").alias("days"), F.sum("valid_records").alias("valid_records"))
    )
    is_complete = (col("days_failed") == 0) & (col("valid_records") > 0)
    return (
        feeds.select("feed_id")
        .join(success_counts, "feed_id", "left")
        .fillna(0)
        .select("feed_id", (days - col("days")).alias("days_failed"), "valid_records")
        .withColumn("outcome", when(is_complete, "complete").otherwise("failed"))
    )

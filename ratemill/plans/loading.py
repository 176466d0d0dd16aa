"""Shared payload loading step, and the job that rebuilds a warehouse from the archive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratemill.concurrency import run_concurrently
from ratemill.ingest.parsing import (
    classify_payloads,
    parse_records,
    build_quarantine_rows,
    filter_valid_rates,
)
from ratemill.schemas import ARRIVAL_ORDER
from ratemill.sources.files import observe_aggregates
from ratemill.sources.scratch import Scratch
from ratemill.sources.warehouse import StoreResult, Warehouse, new_run_id


@dataclass(frozen=True)
class LoadResult:
    """Parsed records and write results of a load, readable only while its `Scratch` is open."""

    records: DataFrame
    stored: StoreResult

    @property
    def outcomes(self) -> DataFrame:
        """The outcome of each payload."""
        return classify_payloads(self.records)


def load_payloads(
    payloads: DataFrame,
    warehouse: Warehouse,
    order: Sequence[str],
    scratch: Scratch,
    run_id: str,
    *,
    newer_only: bool = False,
) -> LoadResult:
    """Parse payloads once, store valid rates and write invalid records to the 'quarantine' log."""
    months_expr = f"collect_set({warehouse.facts.layout.expression})"
    parsed, observation = observe_aggregates(
        parse_records(payloads), months=months_expr
    )
    records = scratch.hold(parsed)
    rates = filter_valid_rates(records)
    store_result, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            rates, order, scratch, newer_only=newer_only, **observation.get
        ),
        lambda: warehouse.write_log(
            "quarantine", run_id, build_quarantine_rows(records)
        ),
    )
    return LoadResult(records, store_result)


def control_totals(facts: DataFrame) -> DataFrame:
    """Return `fact_rows` and `rate_sum` per feed so that operators can reconcile a load."""
    return facts.groupBy("feed_id").agg(
        count("*").alias("fact_rows"), F.sum("rate").alias("rate_sum")
    )


def rebuild_warehouse(payloads: DataFrame, warehouse: Warehouse) -> int:
    """Load a full payload archive and return the exported row count.

    Duplicate rates are resolved by keeping the latest arrival.
    """
    warehouse.bootstrap()
    with Scratch(warehouse.spark) as scratch:
        load_payloads(payloads, warehouse, ARRIVAL_ORDER, scratch, new_run_id())
    return warehouse.publish()

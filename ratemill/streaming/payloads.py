"""Streaming jobs over landed payloads.

Each job processes the data that has arrived since its last run, then stops. Jobs that take a
`folder` store their output table and checkpoint there and return the table's current contents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import DateType, LongType

from ratemill.functions.json_array import array_length
from ratemill.ingest.parsing import parse_records, filter_valid_rates
from ratemill.plans.loading import load_payloads
from ratemill.schemas import ARRIVAL_ORDER, FACTS, build_schema
from ratemill.sources.keyed_table import RATES_BY_MONTH, KeyedTable, monthly_layout
from ratemill.sources.scratch import Scratch
from ratemill.sources.warehouse import Warehouse, short_hash
from ratemill.streaming.runner import drain

_HEALTH_KEY = ["feed_id", "fetch_date"]
_COUNTERS = ["requests", "fetch_errors", "bad_bodies", "empty_bodies", "body_bytes"]
_HEALTH_SCHEMA = build_schema(
    "feed_id",
    fetch_date=DateType(),
    **dict.fromkeys([*_COUNTERS, "last_batch"], LongType()),
)


def load_warehouse(payloads: DataFrame, warehouse: Warehouse, checkpoint: str) -> int:
    """Upsert each micro-batch into the warehouse, then export and return the exported row count.

    Rows are versioned by source payload, so the latest payload wins even if files land out of order.
    """

    def load_batch(batch_df: DataFrame, scratch: Scratch, batch_id: int) -> None:
        run_id = f"stream-{short_hash(checkpoint)}-{batch_id}"
        load_payloads(
            batch_df, warehouse, ARRIVAL_ORDER, scratch, run_id, newer_only=True
        )

    warehouse.bootstrap()
    drain(payloads, checkpoint, load_batch)
    return warehouse.publish()


def pass_distinct_rates(payloads: DataFrame, folder: str) -> DataFrame:
    """Append each distinct published rate once, dropping duplicates and keeping corrections.

    Rates are deduplicated against the output table. This avoids an unbounded state store and
    allows map-side deduplication before the shuffle.
    """
    table = KeyedTable(
        payloads.sparkSession, f"{folder}/rates", FACTS, FACTS.names, RATES_BY_MONTH
    )

    def append_new_rates(batch_df: DataFrame, scratch: Scratch, _: int) -> None:
        rates = filter_valid_rates(parse_records(batch_df)).select(*FACTS.names)
        table.append_new(rates.distinct())

    drain(payloads, f"{folder}/progress", append_new_rates)
    return table.read().select(*FACTS.names)


def monitor_feed_health(payloads: DataFrame, folder: str) -> DataFrame:
    """Maintain request, failure, empty response and byte counts per feed and fetch date.

    The output table is the only state, so dates that receive no new payloads add no overhead. Each
    row records the last batch ID applied to it, which prevents double counting on replay.
    """
    layout = monthly_layout("fetch_date", "fetch_month", ["fetch_date", "feed_id"])
    table = KeyedTable(
        payloads.sparkSession, f"{folder}/counters", _HEALTH_SCHEMA, _HEALTH_KEY, layout
    )

    def update_counters(batch_df: DataFrame, scratch: Scratch, batch_id: int) -> None:
        counts = scratch.hold(_health_counts(batch_df))
        stored = table.read_around(counts).select(
            *_HEALTH_KEY, struct("*").alias("stored")
        )
        pending = counts.join(stored, _HEALTH_KEY, "left").filter(
            coalesce("stored.last_batch", lit(-1)) < batch_id
        )
        totals = {
            name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in _COUNTERS
        }
        table.upsert(
            pending.withColumns({**totals, "last_batch": lit(batch_id)}).drop("stored")
        )

    table.recover()
    drain(payloads, f"{folder}/progress", update_counters)
    return table.read().select(*_HEALTH_KEY, *_COUNTERS)


def _health_counts(payloads: DataFrame) -> DataFrame:
    fetch_succeeded = isnull("fetch_error")
    return (
        payloads.withColumn(
            "elements", when(fetch_succeeded, array_length(col("body")))
        )
        .groupBy("feed_id", col("fetched_at").cast("date").alias("fetch_date"))
        .agg(
            count("*").alias("requests"),
            count("fetch_error").alias("fetch_errors"),
            count_if(fetch_succeeded & isnull("elements")).alias("bad_bodies"),
            count_if(col("elements") == 0).alias("empty_bodies"),
            F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
        )
    )

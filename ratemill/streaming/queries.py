"""Streaming jobs exposed as named queries.

Each query replays a table from `data_dir` through its job in two chunks, so the job has to resume
from its checkpoint, and returns the final result. Each run uses a new directory under
`spark.checkpoint.dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratemill.plans.queries import create_seeded_warehouse
from ratemill.sources.scratch import new_scratch_path
from ratemill.sources.tables import read_facts, read_payloads, read_staged_rates
from ratemill.streaming import payloads, rates
from ratemill.streaming.runner import replay


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads into the warehouse and return the export."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    checkpoint = new_scratch_path(spark, "progress")
    job = partial(payloads.load_warehouse, warehouse=warehouse, checkpoint=checkpoint)
    replay(
        read_payloads(spark, data_dir),
        "batch_seq",
        new_scratch_path(spark, "landing"),
        job,
    )
    return warehouse.read_export()


def stream_distinct_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated published rates, including both originals and corrections."""
    job = partial(
        payloads.pass_distinct_rates, folder=new_scratch_path(spark, "distinct-rates")
    )
    return replay(
        read_payloads(spark, data_dir),
        "batch_seq",
        new_scratch_path(spark, "landing"),
        job,
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, failure, empty response and byte counts per feed and fetch date."""
    job = partial(
        payloads.monitor_feed_health, folder=new_scratch_path(spark, "feed-health")
    )
    return replay(
        read_payloads(spark, data_dir),
        "batch_seq",
        new_scratch_path(spark, "landing"),
        job,
    )


def stream_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rates and return the daily changes table."""
    job = partial(
        rates.keep_daily_changes, folder=new_scratch_path(spark, "daily-changes")
    )
    return replay(
        read_staged_rates(spark, data_dir),
        "load_seq",
        new_scratch_path(spark, "inbox"),
        job,
    )


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rates and return the latest-rate summary card for each series."""
    job = partial(
        rates.keep_latest_rates, folder=new_scratch_path(spark, "latest-rates")
    )
    return replay(
        read_staged_rates(spark, data_dir),
        "load_seq",
        new_scratch_path(spark, "inbox"),
        job,
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each staged rate that moves 5% or more from the previous stored rate."""
    facts = read_facts(spark, data_dir)
    job = partial(
        rates.raise_move_alerts,
        facts=facts,
        folder=new_scratch_path(spark, "move-alerts"),
    )
    return replay(
        read_staged_rates(spark, data_dir),
        "load_seq",
        new_scratch_path(spark, "inbox"),
        job,
    )

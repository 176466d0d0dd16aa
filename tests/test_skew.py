"""Tests that code paths for large or skewed tables return the same rows as the default paths."""

import random
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, spark_partition_id
from pyspark.sql.types import LongType

from ratemill.analytics import audits, comparisons, dashboard
from ratemill.catalogue import discover_queries
from ratemill.models import comovement
from ratemill.operators import median, skew
from ratemill.operators.components import component_roots
from ratemill.schemas import ARRIVAL_ORDER, FACTS, build_schema
from ratemill.sources.scratch import Scratch
from ratemill.sources.tables import read_facts
from ratemill.statements import statement
from tests.builders import make_fact, make_df, write_tables
from tests.compare import assert_same_table, get_physical_plan, rows, run_sql

QUERIES = discover_queries()


def assert_matches_sql(result_df, name, data_dir):
    assert_same_table(result_df.toArrow(), run_sql(statement(name), data_dir))


@pytest.mark.parametrize("counted", [False, True])
def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts, counted):
    skewed_df = spark.range(9000).withColumn("key", greatest("id", lit(2999)))
    lookup_df = spark.range(9000).toDF("key")
    counts_df = spark.sql("SELECT 2999L AS key, 3000 AS count") if counted else None
    joined_df = skew.salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        split_by=["id"],
        rows_per_lane=50,
        counts=counts_df,
    )
    partitions_pdf = joined_df.select(
        "id", "key", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(partitions_pdf["id"]) == list(range(9000))
    assert (
        partitions_pdf[partitions_pdf["key"] == 2999]["task"].value_counts().max()
        < 1000
    )


def test_salted_selection_history_matches_sql(
    spark, no_broadcasts, awkward_data, monkeypatch
):
    monkeypatch.setattr(dashboard, "SELECTIONS_PER_LANE", 2)
    result_df = QUERIES["selection_history"](spark, awkward_data)
    assert "_lane" in get_physical_plan(result_df)
    assert_matches_sql(result_df, "selection_history", awkward_data)


def test_bucketed_median_matches_sql(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    prices = [
        "100",
        "100",
        "100.001",
        "100.002",
        "102",
        "102.000001",
        "98",
        "0.000001",
        "1e11",
    ]
    data_dir = write_tables(
        tmp_path,
        feeds=[{"feed_id": feed_id, "home_currency": "AAA"} for feed_id in range(40)],
        fact_rates=[
            make_fact("USD", day_offset, rng.choice(prices), feed_id)
            for day_offset in range(40)
            for feed_id in range(day_offset + 1)
        ],
    )
    bucketed_median = partial(median.values_with_median, max_sorted=1)
    monkeypatch.setattr(comparisons, "values_with_median", bucketed_median)
    result_df = QUERIES["feed_consensus"](spark, data_dir)
    assert "collect_list" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, "feed_consensus", data_dir)


@pytest.mark.parametrize("name", ["change_correlation", "currency_blocs"])
def test_blockwise_correlation_matches_sql(spark, awkward_data, name):
    result_df = getattr(comovement, name)(read_facts(spark, awkward_data), block_size=3)
    assert_matches_sql(result_df, name, awkward_data)


def test_revisions_are_numbered_across_arrival_buckets(spark):
    rng = random.Random(4)
    arrival_keys = sorted(
        {(rng.randint(-60, 60), rng.randint(0, 1)) for _ in range(80)}
    )
    records = [
        make_fact("USD", 0, rng.choice([1, 1, 1, 2]), batch_seq=batch_seq, pos=pos)
        for batch_seq, pos in arrival_keys
    ]
    changes = [
        (old, new) for old, new in pairwise(records) if old["rate"] != new["rate"]
    ]
    rates_df = make_df(spark, build_schema(*FACTS.names, *ARRIVAL_ORDER), records[::-1])
    revisions_df = audits.find_rate_revisions(rates_df, stretches=30)
    assert rows(
        revisions_df, "revision_no", *ARRIVAL_ORDER, "old_rate", "new_rate"
    ) == [
        (revision_no, new["batch_seq"], new["pos"], old["rate"], new["rate"])
        for revision_no, (old, new) in enumerate(changes, 1)
    ]


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [(1, *endpoints) for endpoints in pairwise(chain)] + [(2, 7, 8), (2, 9, 9)]
    schema = build_schema("feed_id", node=LongType(), parent=LongType())
    edges_df = make_df(spark, schema, [dict(zip(schema.names, edge)) for edge in edges])
    with Scratch(spark) as scratch:
        roots = rows(component_roots(edges_df, ["feed_id"], scratch))
    assert roots == [*((1, node, 0) for node in range(1, 40)), (2, 8, 7)]


def test_sparse_batch_seq_values_keep_bucket_count_bounded(spark):
    # Collectors derive batch_seq from a microsecond timestamp; these values are a minute apart.
    arrivals_df = spark.range(20_000).selectExpr(
        "(1700000000 + id * 60) * 1024000000 AS batch_seq"
    )
    bucket_sizes_df = arrivals_df.groupBy(
        audits.arrival_bucket(arrivals_df, 50)
    ).count()
    assert (
        bucket_sizes_df.count() == 50
        and bucket_sizes_df.agg(F.max("count")).first()[0] < 500
    )

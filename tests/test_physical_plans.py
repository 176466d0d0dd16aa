"""Tests for physical plans when no table is small enough to broadcast."""

import re

import pytest

from ratemill.analytics import queries as analytics
from ratemill.analytics.serving import build_sorted_serving_rows
from ratemill.catalogue import discover_queries
from ratemill.ingest.parsing import get_latest_payloads
from ratemill.operators.series import with_feed_latest_date
from ratemill.schemas import FACT_KEY
from ratemill.sources.tables import read_payloads, read_star_schema
from tests.compare import get_physical_plan

QUERIES = discover_queries()
ANALYTICS_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == analytics.__name__
]

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", ["parse_rates", *ANALYTICS_QUERY_NAMES])
def test_query_has_no_python_udfs_or_non_equi_joins(spark, awkward_data, name):
    operators = " ".join(get_plan_operators(QUERIES[name](spark, awkward_data)))
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", operators)


def test_records_are_parsed_once(spark, awkward_data):
    assert (
        get_physical_plan(QUERIES["parse_rates"](spark, awkward_data)).count("d.M.yyyy")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["ewma_volatility", "volatility_forecast", "volatility_regimes"]
)
def test_model_is_fitted_once_after_one_shuffle(spark, awkward_data, name):
    operators = get_plan_operators(QUERIES[name](spark, awkward_data))
    assert (operators.count("ArrowEvalPython"), operators.count("Exchange")) == (1, 1)


def test_view_shuffles_each_table_once_and_pushes_down_currency_filter(
    spark, awkward_data
):
    view_df = analytics.rates_with_change(spark, awkward_data)
    assert get_plan_operators(view_df).count("Exchange") == 2
    assert (
        get_physical_plan(view_df.where("currency_code = 'USD'")).count(
            "EqualTo(currency_code,USD)"
        )
        == 2
    )


def test_sorted_export_uses_one_shuffle_and_one_sort(spark, awkward_data):
    operators = get_plan_operators(
        build_sorted_serving_rows(*read_star_schema(spark, awkward_data)).orderBy(
            *FACT_KEY
        )
    )
    assert [
        operators.count(operator) for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 1]


def test_top_movers_prunes_rows_and_columns_before_each_shuffle(spark, awkward_data):
    plan = get_physical_plan(analytics.top_movers(spark, awkward_data))
    assert "row_number(), 2, Partial" in plan and "row_number(), 5, Partial" in plan
    assert "diff" not in plan and "name_ru" not in plan


def test_comparison_chart_has_no_window_and_prefilters_series_with_semi_join(
    spark, awkward_data
):
    chart_df = analytics.selection_indexed(spark, awkward_data)
    assert "Window" not in get_plan_operators(
        chart_df
    ) and "LeftSemi" in get_physical_plan(chart_df)


def test_latest_payloads_aggregation_excludes_body_column(spark, awkward_data):
    latest_df = get_latest_payloads(read_payloads(spark, awkward_data))
    aggregates = [
        operator
        for operator in get_physical_plan(latest_df).split("\n\n")
        if "Functions [" in operator
    ]
    assert aggregates and not any("body" in operator for operator in aggregates)
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(requested_date", get_physical_plan(latest_df)
    )


def test_small_feed_count_avoids_shuffle_and_second_aggregation(spark, awkward_data):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    facts_df, _ = read_star_schema(spark, awkward_data)
    payloads_df = read_payloads(spark, awkward_data)
    for result_df in (
        get_latest_payloads(payloads_df),
        with_feed_latest_date(facts_df, facts_df),
    ):
        operators = get_plan_operators(result_df)
        assert "Exchange" not in operators and not any(
            "Aggregate" in operator for operator in operators
        )

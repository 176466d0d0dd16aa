"""Tests that compare approximate quantiles and distinct counts with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ratemill.analytics import queries, sketches
from ratemill.schemas import FACT_KEY
from ratemill.sources.tables import read_staged_rates
from ratemill.statements import statement
from tests.compare import run_sql


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    changes_by_currency = defaultdict(list)
    for row in run_sql(statement("known_changes"), any_data).to_pylist():
        changes_by_currency[row["currency_code"]].append(row["pct_change"])
    estimates = queries.change_quantiles_approx(spark, any_data).collect()
    assert sorted(row.currency_code for row in estimates) == sorted(changes_by_currency)
    for code, observations, *quantiles in estimates:
        values = sorted(changes_by_currency[code])
        assert observations == len(values) and quantiles == sorted(quantiles)
        for percentile, value in zip(sketches.PERCENTILES, quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.001 * observations + 1
            assert min_rank <= max_rank, (code, value)
            assert (
                min_rank - tolerance
                <= percentile / 100 * observations
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, any_data):
    keys_by_month = defaultdict(list)
    for key in read_staged_rates(spark, any_data).select(*FACT_KEY).dropna().collect():
        keys_by_month["all"].append(key)
        keys_by_month[f"{key.rate_date:%Y-%m}"].append(key)
    estimates = queries.distinct_rates_approx(spark, any_data).collect()
    assert sorted(row.rate_month for row in estimates) == sorted(keys_by_month)
    for month, row_count, fact_count, series_count in estimates:
        assert row_count == len(keys_by_month[month])
        assert fact_count == pytest.approx(
            len(set(keys_by_month[month])), rel=0.05, abs=2
        )
        assert series_count == pytest.approx(
            len({key[:2] for key in keys_by_month[month]}), rel=0.05, abs=2
        )

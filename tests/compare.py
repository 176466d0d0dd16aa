"""Helpers for comparing Spark results with reference SQL and plain Python values."""

from pathlib import Path

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from tests.builders import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str, tables=TABLE_SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a small tolerance."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        assert_allclose(
            actual[name], expected[name], rtol=1e-8, atol=1e-11, err_msg=name
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples with nulls first, selecting only `columns` if given."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def column(df: DataFrame, name: str, by: str = "rate_date") -> list:
    """Collect the values of column `name`, ordered by column `by`."""
    return [value for _, value in rows(df, by, name)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_shuffle_row_counts(df: DataFrame, carrying: str = "") -> list[int]:
    """Execute `df` and return the number of records written by each shuffle.

    If `carrying` is given, only shuffles whose output includes that column are counted.
    """
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        name = (node := stack.pop()).nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange" and carrying in node.output().toString():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return counts

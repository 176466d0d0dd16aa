"""Tests for the warehouse tables, the export and the database copy."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from ratemill import schemas
from ratemill.analytics.serving import serving_rows, build_sorted_serving_rows
from ratemill.ingest import constraints
from ratemill.sources import files, keyed_table
from ratemill.sources.export import read_export, write_export
from ratemill.sources.keyed_table import InterruptedWriteError, KeyedTable
from ratemill.sources.scratch import Scratch
from ratemill.sources.tables import read_star_schema
from ratemill.sources.warehouse import Warehouse
from tests.builders import (
    make_currency,
    day,
    make_facts_df,
    make_df,
    series,
    staged,
    make_staged_rates_df,
    make_star_schema,
)
from tests.compare import column, get_physical_plan, rows

RATES_SCHEMA = schemas.build_schema(*schemas.STAGING_ORDER, *schemas.RATE_COLUMNS)


def store(warehouse, *rates):
    with Scratch(warehouse.spark) as scratch:
        batch_df = make_df(warehouse.spark, RATES_SCHEMA, list(rates))
        return warehouse.store(batch_df, schemas.STAGING_ORDER, scratch)


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_replay_is_idempotent_and_rewrites_no_files(warehouse):
    rate = staged(1, 0, "USD", 0, 99, rate_date=date(1900, 1, 1))
    first_result = store(warehouse, rate)
    files_before = list_parquet_files(warehouse.root)
    replay_result = store(warehouse, rate, rate)
    assert (
        first_result.facts.inserted,
        replay_result.facts.unchanged,
        replay_result.currencies.written,
    ) == (1, 1, 1)
    assert list_parquet_files(warehouse.root) == files_before
    assert rows(warehouse.rates(), "rate_date", "rate") == [(date(1900, 1, 1), 99)]


def test_new_dates_are_appended_without_rewriting_existing_files(warehouse):
    store(warehouse, staged(1, 0, "USD", 0, 10), staged(1, 1, "USD", 40, 20))
    january_files = list_parquet_files(f"{warehouse.facts.path}/rate_month=202401")
    store(warehouse, staged(2, 0, "USD", 1, 11), staged(2, 1, "USD", 40, 21))
    assert (
        list_parquet_files(f"{warehouse.facts.path}/rate_month=202401") > january_files
    )
    assert column(warehouse.rates(), "rate") == [10, 11, 21]


def test_correction_upserts_row_and_writes_only_its_partition(warehouse):
    store(warehouse, staged(1, 0, "USD", 0, 10), staged(1, 1, "EUR", 0, 20))
    store(warehouse, staged(1, 2, "EUR", 40, 5))
    february_files = list_parquet_files(f"{warehouse.facts.path}/rate_month=202402")
    result = store(
        warehouse, staged(2, 0, "USD", 0, 11), staged(2, 1, "USD", 1, 12, name_en="New")
    )
    assert (result.facts.inserted, result.facts.updated, result.currencies.updated) == (
        1,
        1,
        1,
    )
    assert (
        list_parquet_files(f"{warehouse.facts.path}/rate_month=202402")
        == february_files
    )
    assert rows(warehouse.rates(), "name_en", "rate_date", "rate") == [
        ("EUR name_en", day(0), 20),
        ("EUR name_en", day(40), 5),
        ("New", day(0), 11),
        ("New", day(1), 12),
    ]


def test_one_correction_among_many_feeds_writes_one_row_per_table(spark, warehouse):
    store(
        warehouse, *(staged(1, n, "USD", n % 3, 10, feed_id=n // 3) for n in range(600))
    )
    files_before = list_parquet_files(warehouse.root)
    store(warehouse, staged(2, 0, "USD", 1, 11, feed_id=7, name_en="Renamed"))
    files_after = list_parquet_files(warehouse.root)
    assert files_after > files_before
    assert [pq.read_metadata(file).num_rows for file in files_after - files_before] == [
        1,
        1,
    ]
    assert column(warehouse.rates().filter("name_en = 'Renamed'"), "rate") == [
        10,
        11,
        10,
    ]
    assert warehouse.rates().count() == 600


def test_corrections_are_merged_on_read_until_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        keyed_table, "_COMPACTION_MARGIN_BYTES", 2.5 * keyed_table._BYTES_PER_FILE
    )
    warehouse.bootstrap()
    physical_row_counts = []
    for price in (10, 11, 10, 12, 13):
        store(warehouse, staged(1, 0, "USD", 0, price), staged(1, 1, "USD", 1, 5))
        warehouse.refresh_catalog()
        assert column(warehouse.facts.read(), "rate") == [price, 5]
        assert column(spark.table(warehouse.table_name("fact_rates")), "rate") == [
            price,
            5,
        ]
        physical_row_counts.append(spark.read.parquet(warehouse.facts.path).count())
    assert physical_row_counts == [2, 3, 4, 2, 3]
    warehouse.compact()
    assert column(spark.read.parquet(warehouse.facts.path), "rate") == [13, 5]


@pytest.mark.parametrize(
    ("fault", "rule"),
    [
        ({"nominal": 0}, "nominal_positive"),
        ({"iso_numeric": "0007"}, "code_length"),
        ({"diff": None}, "not_null"),
    ],
)
def test_constraint_violation_blocks_fact_and_dimension_writes(warehouse, fault, rule):
    with pytest.raises(constraints.ConstraintError, match=rule):
        store(warehouse, staged(1, 0, "EUR", 0, 1), staged(1, 1, "USD", 0, 1, **fault))
    assert not list_parquet_files(warehouse.root)


def test_constraint_checks_detect_duplicates_and_foreign_key_violations(spark):
    valid_rate = staged(1, 0, "USD", 0, 1)
    assert constraints.has_no_violations(
        constraints.count_violations(make_staged_rates_df(spark, valid_rate))
    )
    assert not constraints.has_no_violations(
        constraints.count_violations(
            make_staged_rates_df(spark, valid_rate, valid_rate)
        )
    )
    other_feed_df = make_df(
        spark, schemas.CURRENCIES, [make_currency("USD", feed_id=2)]
    )
    with pytest.raises(constraints.ConstraintError, match="no dimension row"):
        constraints.require_currencies(
            make_staged_rates_df(spark, valid_rate), other_feed_df
        )


def test_task_failure_during_write_leaves_table_unchanged(
    spark, warehouse, monkeypatch
):
    warehouse.import_facts(make_facts_df(spark, series("USD", [1, 2])))
    original_write = KeyedTable._write
    failing_expr = when(col("rate") == 9, raise_error("disk full")).otherwise(
        col("diff")
    )
    monkeypatch.setattr(
        KeyedTable,
        "_write",
        lambda table, df, mode: original_write(
            table, df.withColumn("diff", failing_expr), mode
        ),
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.import_facts(make_facts_df(spark, series("USD", [9])))
    assert column(warehouse.facts.read(), "rate") == [1, 2]


def test_temp_files_from_killed_write_are_not_committed_by_next_write(spark, warehouse):
    facts_df = make_facts_df(spark, series("USD", [1]))
    facts_df.write.parquet(
        f"{warehouse.facts.path}/_temporary/0/task_1/rate_month=202401"
    )
    warehouse.import_facts(facts_df)
    assert column(warehouse.facts.read(), "rate") == [1]


def test_partition_is_recovered_after_crash_between_delete_and_rename(spark, warehouse):
    staging_dir = f"{warehouse.facts.path}/.spark-staging-killed"
    january_df = make_facts_df(spark, series("USD", [1, 2])).withColumn(
        "rate_month", lit(202401)
    )
    january_df.write.partitionBy("rate_month").parquet(staging_dir)
    with pytest.raises(InterruptedWriteError):
        warehouse.export()
    warehouse.import_facts(make_facts_df(spark, series("USD", [2, 3], start=1)))
    assert column(warehouse.facts.read(), "rate") == [1, 2, 3]


def test_bootstrap_registers_tables_and_discovers_existing_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    warehouse.bootstrap()
    dim_table = warehouse.table_name("dim_currency_revisions")
    assert spark.table(warehouse.table_name("v_rates_with_change")).isEmpty()
    assert "units" in spark.table(dim_table).schema["nominal"].metadata["comment"]
    spark.sql(
        f"INSERT INTO {dim_table} (feed_id, currency_code, feed_block) VALUES (1, 'USD', 0)"
    )
    warehouse.import_facts(make_facts_df(spark, series("USD", [4, 5])))

    Warehouse(spark, warehouse.root, database="seen_afresh").bootstrap()
    serving_df = spark.sql(
        "SELECT nominal, pct_change FROM seen_afresh.v_rates_with_change"
    )
    assert rows(serving_df) == [(1, None), (1, 25)]
    assert spark.table("seen_afresh.fact_rates").count() == 2


def test_persistent_view_returns_serving_rows_of_its_own_warehouse(
    spark, tmp_path, awkward_data
):
    loaded_warehouse, empty_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("filled", "other")
    )
    loaded_warehouse.bootstrap()
    facts_df, currencies_df = read_star_schema(spark, awkward_data)
    loaded_warehouse.import_currencies(currencies_df, trusted=True)
    loaded_warehouse.import_facts(facts_df)
    loaded_warehouse.refresh_catalog()
    empty_warehouse.bootstrap()

    new_session = spark.newSession()
    loaded_view, empty_view = (
        warehouse.table_name("v_rates_with_change")
        for warehouse in (loaded_warehouse, empty_warehouse)
    )
    assert (
        new_session.table(loaded_view).dtypes
        == serving_rows(facts_df, currencies_df).dtypes
    )
    assert rows(new_session.table(loaded_view)) == rows(
        serving_rows(facts_df, currencies_df)
    )
    assert (
        new_session.table(empty_view).isEmpty()
        and new_session.catalog.getTable(loaded_view).description
    )


def test_date_range_lookup_prunes_other_partitions(spark, warehouse):
    warehouse.import_facts(
        make_facts_df(spark, series("USD", range(90)), series("EUR", range(90)))
    )
    warehouse.import_facts(
        make_facts_df(spark, series("USD", [7]), series("USD", [7], start=60))
    )
    for file in list_parquet_files(f"{warehouse.facts.path}/rate_month=202401"):
        file.write_bytes(b"overwritten by the test")
    result_df = warehouse.facts_between(day(59), day(61), "USD")
    assert column(result_df, "rate") == [59, 7, 61]
    assert "EqualTo(currency_code,USD)" in get_physical_plan(result_df)


def test_export_is_sorted_snappy_compressed_and_overwrites_previous_export(
    spark, tmp_path
):
    path = str(tmp_path / "export")
    write_export(serving_rows(*make_star_schema(spark, series("OLD", [1]))), path)
    rate_series = [
        series(code, range(9), feed_id=feed_id)
        for feed_id in (10, 2)
        for code in ("b", "B", "NO")
    ]
    assert (
        write_export(
            build_sorted_serving_rows(
                *make_star_schema(spark, *rate_series, unlisted=["NO"])
            ),
            path,
        )
        == 36
    )

    export_files = sorted(list_parquet_files(path))
    exported = pa.concat_tables(map(pq.read_table, export_files))
    assert exported.num_rows == 36 and exported.column_names == schemas.SERVING.names
    assert exported.equals(
        exported.sort_by([(name, "ascending") for name in schemas.FACT_KEY])
    )
    assert (
        pq.read_metadata(export_files[0]).row_group(0).column(0).compression == "SNAPPY"
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    serving_df = serving_rows(*make_star_schema(spark, series("USD", [1, 2])))
    write_export(serving_df, path)
    failing_expr = when(col("rate") == 2, raise_error("disk full")).otherwise(
        col("diff")
    )
    with pytest.raises(Exception, match="disk full"):
        write_export(serving_df.withColumn("diff", failing_expr), path)
    assert column(spark.read.parquet(path), "rate") == [1, 2]


@pytest.mark.parametrize(("moves", "visible"), [(0, 1), (1, 1), (2, 2)])
def test_export_stays_readable_after_interrupted_swap(
    spark, tmp_path, monkeypatch, moves, visible
):
    def export_rate(price):
        write_export(
            serving_rows(*make_star_schema(spark, series("USD", [price]))),
            f"{tmp_path}/export",
        )

    export_rate(1)
    remaining_moves = [files.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *args: remaining_moves.pop()(*args))
        export_rate(2)
    assert column(read_export(spark, f"{tmp_path}/export"), "rate") == [visible]
    export_rate(3)
    assert column(read_export(spark, f"{tmp_path}/export"), "rate") == [3]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "export",
        "export.standby",
    ]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_refuses_to_overwrite_non_dataset_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_export(
            serving_rows(*make_star_schema(spark, series("USD", [1]))),
            str(tmp_path / target),
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_export_supports_decimal_and_float_exports(spark, tmp_path):
    serving_df = serving_rows(
        *make_star_schema(spark, series("USD", [5, 0, "4.123456"]))
    )
    write_export(serving_df, f"{tmp_path}/exact")
    write_export(serving_df, f"{tmp_path}/floats", floats=True)
    for floats in (True, False):
        export_dfs = (
            read_export(spark, f"{tmp_path}/{name}", floats=floats)
            for name in ("exact", "floats")
        )
        decimal_export_df, float_export_df = export_dfs
        assert decimal_export_df.dtypes == float_export_df.dtypes and rows(
            decimal_export_df
        ) == rows(float_export_df)
        assert column(float_export_df, "pct_change") == [None, -100, None]

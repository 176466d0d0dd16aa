"""Builders for small test input tables. All feeds, names and rates are synthetic."""

import json
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill import schemas

MONDAY = date(2024, 1, 1)

TABLE_SCHEMAS = {
    "feeds": schemas.FEEDS,
    "payloads": schemas.PAYLOADS,
    "staged_rates": schemas.STAGED_RATES,
    "dim_currency": schemas.CURRENCIES,
    "fact_rates": schemas.FACTS,
    "selections": schemas.SELECTIONS,
    "amounts": schemas.AMOUNTS,
}


def day(offset: int) -> date:
    """Return the date `offset` days after the base date, which is a Monday."""
    return MONDAY + timedelta(days=offset)


def to_decimals(*values) -> list[Decimal | None]:
    return [None if value is None else Decimal(str(value)) for value in values]


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts. Missing columns are null and extra keys are ignored."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_currency(code: str = "USD", feed_id: int = 1, **overrides) -> dict:
    names = {name: f"{code} {name}" for name in schemas.NAME_COLUMNS}
    row = {
        "feed_id": feed_id,
        "currency_code": code,
        "iso_numeric": "007",
        "nominal": 1,
    }
    return row | names | overrides


def make_fact(
    code: str, when: int | date, price, feed_id: int = 1, **overrides
) -> dict:
    (price,) = to_decimals(price)
    return {
        "feed_id": feed_id,
        "currency_code": code,
        "rate_date": day(when) if isinstance(when, int) else when,
        "rate": price.quantize(Decimal("0.0001"), ROUND_HALF_UP),
        "rate_per_unit": price.quantize(Decimal("0.000001"), ROUND_HALF_UP),
        "diff": Decimal(0),
    } | overrides


def series(code: str, prices, start: int = 0, feed_id: int = 1) -> list[dict]:
    """Build one fact row per day from day offset `start`, skipping days whose price is None."""
    daily_prices = enumerate(prices, start)
    return [
        make_fact(code, offset, price, feed_id)
        for offset, price in daily_prices
        if price is not None
    ]


def make_facts_df(spark: SparkSession, *row_lists: list[dict]) -> DataFrame:
    return make_df(spark, schemas.FACTS, [row for rows in row_lists for row in rows])


def make_star_schema(
    spark: SparkSession, *row_lists: list[dict], unlisted=()
) -> tuple[DataFrame, DataFrame]:
    """Build fact and dimension DataFrames, omitting `unlisted` codes from the dimension."""
    keys = {
        (row["currency_code"], row["feed_id"]) for rows in row_lists for row in rows
    }
    dim_rows = [make_currency(*key) for key in keys if key[0] not in unlisted]
    return make_facts_df(spark, *row_lists), make_df(
        spark, schemas.CURRENCIES, dim_rows
    )


def staged(load_seq: int, pos: int, code: str, when: int, price, **overrides) -> dict:
    return (
        {"load_seq": load_seq, "pos": pos}
        | make_currency(code)
        | make_fact(code, when, price)
        | overrides
    )


def make_record(code: str = "USD", when: int = 0, rate="100.00", **overrides) -> dict:
    """Build a raw record in the source feed's format."""
    return {
        "id": 1,
        "Ccy": code,
        "Code": "007",
        "CcyNm_EN": "Test Crown",
        "CcyNm_RU": "Пробная крона",
        "CcyNm_UZ": "Sinov kronasi",
        "CcyNm_UZC": "Синов кронаси",
        "Nominal": "1",
        "Rate": str(rate),
        "Diff": "-0.25",
        "Date": f"{day(when):%d.%m.%Y}",
    } | overrides


def make_payload(
    batch_seq: int, when: int, body, feed_id: int = 1, **overrides
) -> dict:
    """Build a payload row. A list `body` is serialized to JSON; other values are used as is."""
    return {
        "batch_seq": batch_seq,
        "feed_id": feed_id,
        "requested_date": day(when),
        "fetched_at": datetime.combine(day(when), time(7, 0, 0, 123456)),
        "body": (
            json.dumps(body, ensure_ascii=False) if isinstance(body, list) else body
        ),
        "fetch_error": None,
    } | overrides


def make_payloads_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.PAYLOADS, list(rows))


def make_staged_rates_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.STAGED_RATES, list(rows))


def make_amount(
    amount_id: int, when: int, code: str, value, target: str = "AAA", **overrides
) -> dict:
    return {
        "amount_id": amount_id,
        "feed_id": 1,
        "account_id": 1,
        "amount_date": day(when),
        "currency_code": code,
        "amount": to_decimals(value)[0],
        "target_code": target,
    } | overrides

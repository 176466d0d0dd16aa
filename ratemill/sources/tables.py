"""Readers for a data folder that holds each input table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratemill import schemas


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feeds: one row per publisher, with its URL and backfill window."""
    return _read_table(spark, data_dir, "feeds", schemas.FEEDS)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payloads: one row per request to a feed, with the raw response."""
    return _read_table(spark, data_dir, "payloads", schemas.PAYLOADS)


def read_staged_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged rates: batches of typed but unvalidated rates waiting to be loaded."""
    return _read_table(spark, data_dir, "staged_rates", schemas.STAGED_RATES)


def read_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currency dimension: one row per series."""
    return _read_table(spark, data_dir, "dim_currency", schemas.CURRENCIES)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rate fact table: one row per series and publication date."""
    return _read_table(spark, data_dir, "fact_rates", schemas.FACTS)


def read_star_schema(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the fact table and the currency dimension."""
    return read_facts(spark, data_dir), read_currencies(spark, data_dir)


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filters: each has a feed, a list of currencies and a date range."""
    return _read_table(spark, data_dir, "selections", schemas.SELECTIONS)


def read_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dated monetary amounts booked to accounts, to be valued at a feed's rates."""
    return _read_table(spark, data_dir, "amounts", schemas.AMOUNTS)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")

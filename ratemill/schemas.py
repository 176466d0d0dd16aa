"""Schemas and column lists shared by the jobs.

A *feed* is one publisher of daily rates. A *series* is one currency of one feed. It has at most
one stored rate per day, so its length is bounded by the date range regardless of table size.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)
UNIT_PRICE = DecimalType(18, 6)
PERCENT = DecimalType(28, 4)
VALUE = DecimalType(38, 4)

# A column has the same type in every table that contains it.
COLUMN_TYPES = {
    "account_id": LongType(),
    "amount": MONEY,
    "amount_date": DateType(),
    "amount_id": LongType(),
    "backfill_end": DateType(),
    "backfill_start": DateType(),
    "backfill_years": IntegerType(),
    "batch_seq": LongType(),
    "body": StringType(),
    "codes": ArrayType(StringType()),
    "connection": LongType(),
    "currency_code": StringType(),
    "diff": MONEY,
    "end_date": DateType(),
    "feed_id": LongType(),
    "feed_name": StringType(),
    "fetch_error": StringType(),
    "fetched_at": TimestampNTZType(),
    "home_currency": StringType(),
    "host": StringType(),
    "iso_numeric": StringType(),
    "latest_url": StringType(),
    "load_seq": LongType(),
    "name_en": StringType(),
    "name_ru": StringType(),
    "name_uz": StringType(),
    "name_uz_cyrillic": StringType(),
    "nominal": IntegerType(),
    "pause_seconds": DoubleType(),
    "pct_change": PERCENT,
    "pos": IntegerType(),
    "prev_rate_per_unit": UNIT_PRICE,
    "rate": MONEY,
    "rate_date": DateType(),
    "rate_per_unit": UNIT_PRICE,
    "requested_date": DateType(),
    "selection_id": LongType(),
    "start_date": DateType(),
    "target_code": StringType(),
    "url": StringType(),
    "url_template": StringType(),
}


def build_schema(*names: str, **extra_columns) -> StructType:
    """Build a schema from `names` in `COLUMN_TYPES`, followed by `extra_columns` as name=type."""
    types = {name: COLUMN_TYPES[name] for name in names} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SERIES_KEY = ["feed_id", "currency_code"]
FACT_KEY = [*SERIES_KEY, "rate_date"]
REQUEST_KEY = ["feed_id", "requested_date"]

NAME_COLUMNS = ["name_en", "name_ru", "name_uz", "name_uz_cyrillic"]
ATTRIBUTE_COLUMNS = ["iso_numeric", *NAME_COLUMNS, "nominal"]
MEASURE_COLUMNS = ["rate", "rate_per_unit", "diff"]
RATE_COLUMNS = [*SERIES_KEY, *ATTRIBUTE_COLUMNS, *MEASURE_COLUMNS, "rate_date"]
SERVING_LABELS = ["name_en", "name_ru", "nominal"]
SERVING_MEASURES = [*MEASURE_COLUMNS, "prev_rate_per_unit", "pct_change"]

# Orderings for deduplicating rates: the record that sorts last is kept.
ARRIVAL_ORDER = ["batch_seq", "pos"]
CALENDAR_ORDER = ["requested_date", "pos"]
STAGING_ORDER = ["load_seq", "pos"]

FEEDS = build_schema(
    "feed_id",
    "feed_name",
    "home_currency",
    "url_template",
    "latest_url",
    "backfill_start",
    "backfill_end",
    "backfill_years",
)
PAYLOADS = build_schema("batch_seq", *REQUEST_KEY, "fetched_at", "body", "fetch_error")
STAGED_RATES = build_schema(
    *STAGING_ORDER, *SERIES_KEY, *ATTRIBUTE_COLUMNS, "rate", "diff", "rate_date"
)
CURRENCIES = build_schema(*SERIES_KEY, *ATTRIBUTE_COLUMNS)
FACTS = build_schema(*FACT_KEY, *MEASURE_COLUMNS)
SELECTIONS = build_schema("selection_id", "feed_id", "codes", "start_date", "end_date")
AMOUNTS = build_schema(
    "amount_id",
    "feed_id",
    "account_id",
    "amount_date",
    "currency_code",
    "amount",
    "target_code",
)
SERVING = build_schema(
    "feed_id", "rate_date", "currency_code", *SERVING_LABELS, *SERVING_MEASURES
)

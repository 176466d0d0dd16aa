"""Parse raw JSON payloads into typed rates, tracking rejected records and failed payloads.

`parse_records` runs in a single pass without a shuffle. Valid rates, rejects and payload outcomes
are all derived from its result, so a job that needs all three only parses once.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from ratemill.functions import fields
from ratemill.functions.json_array import (
    element_json,
    parse_string_records,
    split_elements,
)
from ratemill.functions.money import unit_price_of
from ratemill.operators.filters import filter_without_pushdown
from ratemill.operators.sieve import bloom_semi_join
from ratemill.operators.skew import (
    collect_if_broadcastable,
    is_auto_broadcast,
    repartition_small_input,
)
from ratemill.schemas import MONEY, RATE_COLUMNS, REQUEST_KEY, UNIT_PRICE

# Maps the JSON keys of a feed record to output columns, in validation order.
RECORD_KEYS = {
    "Nominal": "nominal",
    "Rate": "rate",
    "Ccy": "currency_code",
    "Code": "iso_numeric",
    "CcyNm_EN": "name_en",
    "CcyNm_RU": "name_ru",
    "CcyNm_UZ": "name_uz",
    "CcyNm_UZC": "name_uz_cyrillic",
    "Diff": "diff",
    "Date": "rate_date",
}

REJECT_REASONS = ("not_object", *RECORD_KEYS)

# Outcomes for payloads that did not contain a JSON array.
FAILED_OUTCOMES = ("fetch_error", "bad_body")

# Wide enough for any value of the rate column, with the remaining precision used for scale.
_UNROUNDED_RATE_TYPE = "decimal(38,24)"
_RECORD_POSITION_COLUMNS = ["batch_seq", "pos", "requested_date"]


def parse_records(payloads: DataFrame, *, with_raw: bool = False) -> DataFrame:
    """Parse payloads into one typed row per array element, with a `reject_reason` if invalid.

    The reason is 'not_object' or the first missing or invalid key in `RECORD_KEYS`. A payload with
    no elements produces one row with a null `pos` and the reason 'fetch_error', 'bad_body' or
    'empty'. Rejected records include their extracted fields as JSON in `fields_read`. `with_raw`
    also adds the full element as `raw`, at the cost of parsing every body twice.
    """
    array_columns = {"records": _build_records_expr()}
    diagnostic_columns = {"fields_read": to_json("texts")}
    if with_raw:
        array_columns["elements"] = split_elements(_fetched_body())
        diagnostic_columns["raw"] = element_json(col("elements"), col("pos"))
    records = (
        repartition_small_input(payloads, "batch_seq")
        .withColumns(array_columns)
        .select("*", posexplode_outer("records").alias("pos", "texts"))
    )
    return (
        _with_typed_fields(records)
        .withColumn("reject_reason", _reject_reason())
        .select(
            *_RECORD_POSITION_COLUMNS,
            *RATE_COLUMNS,
            *(
                when(_is_rejected(), value).alias(name)
                for name, value in diagnostic_columns.items()
            ),
            "reject_reason",
        )
    )


def filter_valid_rates(records: DataFrame) -> DataFrame:
    """Return the valid rates with their position in the payload, without deduplicating."""
    return filter_without_pushdown(records, isnull("reject_reason")).select(
        *_RECORD_POSITION_COLUMNS, *RATE_COLUMNS
    )


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return malformed records with their raw JSON and reason. Requires parsing `with_raw`."""
    rejected = filter_without_pushdown(records, _is_rejected())
    return rejected.select("batch_seq", "pos", *REQUEST_KEY, "raw", "reject_reason")


def build_quarantine_rows(records: DataFrame) -> DataFrame:
    """Return one quarantine row for each malformed record and each failed payload."""
    quarantined = filter_without_pushdown(records, col("reject_reason") != "empty")
    return quarantined.select(
        "batch_seq", "pos", *REQUEST_KEY, "fields_read", "reject_reason"
    )


def classify_payloads(records: DataFrame) -> DataFrame:
    """Return one row per payload with its `outcome`, record counts and published date.

    A payload with valid records is 'fresh' if any of them has the requested date. Otherwise it is
    a 'repeat': many feeds resend their last publication on non-trading days.
    """
    is_valid = isnull("reject_reason")
    payload_stats = records.groupBy("batch_seq", *REQUEST_KEY).agg(
        count_if(is_valid).alias("valid_records"),
        count_if(_is_rejected()).alias("rejected_records"),
        F.max(when(is_valid, col("rate_date"))).alias("published_date"),
        bool_or(is_valid & (col("rate_date") == col("requested_date"))).alias("fresh"),
        *(
            bool_or(col("reject_reason") == name).alias(name)
            for name in FAILED_OUTCOMES
        ),
    )
    outcome = (
        when(col("fetch_error"), "fetch_error")
        .when(col("bad_body"), "bad_body")
        .when(col("fresh"), "fresh")
        .when(col("valid_records") > 0, "repeat")
        .when(col("rejected_records") > 0, "all_rejected")
        .otherwise("empty")
    )
    return payload_stats.select(
        "batch_seq",
        *REQUEST_KEY,
        outcome.alias("outcome"),
        "valid_records",
        "rejected_records",
        "published_date",
    )


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return each feed's last attempt for its latest requested date, whether or not it succeeded.

    The latest keys are computed without reading the body column, and the scan is then pruned to
    their dates. If the keys are small enough to broadcast, no bodies are shuffled.
    """
    latest_attempt = F.max(struct("requested_date", "batch_seq")).alias("last")
    latest_keys = payloads.groupBy("feed_id").agg(latest_attempt).select("last.*")
    if (collected_keys := collect_if_broadcastable(latest_keys)) is not None:
        dates = collected_keys["requested_date"].unique().to_pylist()
        latest_keys = broadcast(payloads.sparkSession.createDataFrame(collected_keys))
    else:
        (dates,) = latest_keys.agg(collect_set("requested_date")).first()
    candidates = payloads.filter(col("requested_date").isin(dates))
    return candidates.join(latest_keys.select("batch_seq"), "batch_seq", "left_semi")


def last_attempts(payloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the last attempt for each feed and date in `requests`, whether or not it succeeded.

    Attempts are selected without reading the body column, and few non-matching bodies are shuffled.
    """
    latest_keys = payloads.groupBy(*REQUEST_KEY).agg(
        F.max("batch_seq").alias("batch_seq")
    )
    # Force a sort-merge join: Spark estimates an exploded calendar at the size of the feeds table
    # and would otherwise broadcast it.
    requested_keys = latest_keys.join(requests.hint("merge"), REQUEST_KEY, "left_semi")
    if not is_auto_broadcast(requested_keys.select("batch_seq")):
        payloads = bloom_semi_join(payloads, requested_keys, ["batch_seq"])
    return payloads.join(requested_keys, "batch_seq", "left_semi")


def _fetched_body() -> Column:
    return when(isnull("fetch_error"), col("body"))


@cache
def _build_records_expr() -> Column:
    """Build the parsing expression, cached so a stream does not repeat its ~1,000 JVM calls."""
    return parse_string_records(_fetched_body(), list(RECORD_KEYS))


def _with_typed_fields(records: DataFrame) -> DataFrame:
    """Add the typed rate columns, each null where its source field is missing or invalid."""
    trimmed = records.withColumns(
        {
            name: fields.trim_whitespace(col(f"texts.{key}"))
            for key, name in RECORD_KEYS.items()
        }
    )
    validated = trimmed.withColumns(
        {
            "currency_code": fields.parse_short_code(col("currency_code")),
            "iso_numeric": fields.parse_short_code(col("iso_numeric")),
            "nominal": fields.parse_positive_integer(col("nominal")),
            "rate": fields.normalize_decimal_string(col("rate")),
            "diff": fields.normalize_decimal_string(col("diff")),
            "rate_date": fields.parse_day_month_year(col("rate_date")),
        }
    )
    # Truncating is safe: digits beyond the unit price scale + 1 cannot change the rounded quotient.
    unrounded = fields.truncate_decimal_string(
        col("rate"), UNIT_PRICE.scale + 1
    ).try_cast(_UNROUNDED_RATE_TYPE)
    return validated.withColumn("unrounded", unrounded).withColumns(
        {
            "rate_per_unit": unit_price_of(col("unrounded"), col("nominal")),
            "rate": col("rate").try_cast(MONEY),
            "diff": col("diff").try_cast(MONEY),
        }
    )


def _reject_reason() -> Column:
    reason = (
        when(isnotnull("fetch_error"), "fetch_error")
        .when(isnull("records"), "bad_body")
        .when(isnull("pos"), "empty")
        .when(isnull("texts"), "not_object")
    )
    for key, name in RECORD_KEYS.items():
        is_invalid = (
            isnull(name) | isnull("rate_per_unit") if key == "Rate" else isnull(name)
        )
        reason = reason.when(is_invalid, key)
    return reason


def _is_rejected() -> Column:
    return isnotnull("pos") & isnotnull("reject_reason")

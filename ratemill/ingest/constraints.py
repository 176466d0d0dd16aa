"""Warehouse constraints implemented as DataFrame checks, since Parquet does not enforce them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    sort_array,
    struct,
    when,
)

from ratemill.functions.fields import MAX_CODE_LENGTH
from ratemill.functions.money import unit_price_of
from ratemill.operators.merge import latest_per_key
from ratemill.operators.skew import lookup_join
from ratemill.schemas import (
    ATTRIBUTE_COLUMNS,
    FACT_KEY,
    SERIES_KEY,
    STAGING_ORDER,
    UNIT_PRICE,
)

_STAGED_COLUMNS = (*FACT_KEY, *ATTRIBUTE_COLUMNS, "rate", "diff")
_UNIT_PRICE_LIMIT = 10 ** (UNIT_PRICE.precision - UNIT_PRICE.scale)


class ConstraintError(ValueError):
    """Raised when rows about to be written violate a warehouse constraint."""


def build_row_rules(columns: Collection[str] = _STAGED_COLUMNS) -> dict[str, Column]:
    """Return the violation condition of each row rule for `columns`, keyed by rule name."""
    code_columns = [
        name for name in ("currency_code", "iso_numeric") if name in columns
    ]
    nominal = col("nominal")
    rules = {
        "not_null": expr(" OR ".join(f"{name} IS NULL" for name in columns)),
        "code_length": expr(
            " OR ".join(f"length({name}) > {MAX_CODE_LENGTH}" for name in code_columns)
        ),
    }
    if "nominal" in columns:
        rules["nominal_positive"] = nominal <= 0
    if "nominal" in columns and "rate" in columns:
        rate_limit = nominal.cast("decimal(10,0)") * _UNIT_PRICE_LIMIT
        rules["numeric_range"] = (nominal > 0) & (F.abs("rate") >= rate_limit)
    return rules


def first_violated_rule(columns: Collection[str] = _STAGED_COLUMNS) -> Column:
    """Return the name of the first violated rule from `build_row_rules`, or null if all pass."""
    return coalesce(
        *(
            when(is_violated, name)
            for name, is_violated in build_row_rules(columns).items()
        )
    )


def filter_loadable_rates(staged: DataFrame) -> DataFrame:
    """Return the staged rows that pass all row rules, with `rate_per_unit` added."""
    return _with_unit_price(staged.filter(first_violated_rule().isNull()))


def find_unloadable_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows that violate a row rule, with the first violation as `rule_name`."""
    return staged.withColumn("rule_name", first_violated_rule()).filter(
        isnotnull("rule_name")
    )


def find_rejected_batches(staged: DataFrame) -> DataFrame:
    """Return one row per `load_seq` with unloadable rows, with their count and violated rules."""
    return (
        find_unloadable_rows(staged)
        .groupBy("load_seq")
        .agg(
            F.count("*").alias("unloadable_rows"),
            sort_array(collect_set("rule_name")).alias("rule_names"),
        )
    )


def get_accepted_rates(staged: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Return the latest rate per key, excluding rows from `rejected_batches`."""
    rejected_load_seqs = rejected_batches.select("load_seq")
    accepted = lookup_join(
        staged, rejected_load_seqs, "load_seq", "left_anti", split_by=["pos"]
    )
    return _with_unit_price(latest_per_key(accepted, FACT_KEY, STAGING_ORDER))


def count_violations(staged: DataFrame) -> DataFrame:
    """Count violations per feed and rule: the row rules, plus 'unique_key' for each duplicate."""
    rules = build_row_rules()
    has_key = isnotnull("currency_code") & isnotnull("rate_date")
    per_key = staged.groupBy(*FACT_KEY).agg(
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        when(has_key, F.count("*") - 1).otherwise(0).alias("unique_key"),
    )
    rule_names = [*rules, "unique_key"]
    per_feed = per_key.groupBy("feed_id").agg(
        *(F.sum(name).alias(name) for name in rule_names)
    )
    counts = per_feed.unpivot("feed_id", rule_names, "rule_name", "violations")
    return counts.filter(col("violations") > 0)


def has_no_violations(violations: DataFrame) -> bool:
    """Return True if the `count_violations` result is empty, so the rows can be written as is."""
    return violations.isEmpty()


def find_orphans(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return the series missing from the currency dimension, with row counts and date ranges."""
    per_series = (
        rates.filter(isnotnull("currency_code"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("orphan_rows"),
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
        )
    )
    return per_series.join(currencies, SERIES_KEY, "left_anti")


def require_currencies(rates: DataFrame, currencies: DataFrame) -> None:
    """Raise `ConstraintError` if any rate has no matching row in the currency dimension."""
    orphans = find_orphans(rates, currencies)
    count, example = orphans.agg(F.count("*"), F.min(struct(*SERIES_KEY))).first()
    if count:
        raise ConstraintError(
            f"{count} series have no dimension row, such as {example.asDict()}"
        )


def _with_unit_price(rates: DataFrame) -> DataFrame:
    return rates.withColumn("rate_per_unit", unit_price_of(col("rate"), col("nominal")))

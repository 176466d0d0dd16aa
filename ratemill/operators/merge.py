"""Upsert helpers: deduplicate rows by key and classify them against the stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

OUTCOMES = ("inserted", "updated", "unchanged")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order` values.

    Uses an aggregation so that duplicates of a hot key are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return df.groupBy(*key).agg(latest).select(*key, "_last.*")


def classify_upsert(new: Column, old: Column, newer_only: bool = False) -> Column:
    """Classify an upsert of `new` over `old` as one of `OUTCOMES`; `old` is null for a new key.

    With `newer_only`, the columns are compared as versions and only a greater one is an update.
    """
    is_update = new > old if newer_only else new != old
    return (
        when(old.isNull(), "inserted").when(is_update, "updated").otherwise("unchanged")
    )


def with_upsert_outcome(
    incoming_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the upsert `outcome` of each incoming row against the stored row with the same key."""
    values = struct(*(name for name in incoming_df.columns if name not in key))
    joined_df = incoming_df.join(
        stored_df.select(*key, values.alias("_stored")), [*key], "left"
    )
    return joined_df.withColumn(
        "outcome", classify_upsert(values, col("_stored"))
    ).drop("_stored")

"""Helpers that prepare daily rate changes as model input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratemill.operators.series import collect_history, known_changes
from ratemill.schemas import FACT_KEY, SERIES_KEY

# Least-squares fits are sensitive to outliers, so they only use changes up to this many percent.
MAX_PLAUSIBLE_CHANGE = 20


def float_changes(facts: DataFrame) -> DataFrame:
    """Return the fact key and percent `change` as a double, for facts with a non-null change."""
    change = col("pct_change").cast("double").alias("change")
    return known_changes(facts).select(*FACT_KEY, change)


def null_if_implausible(change: Column) -> Column:
    """Return the change, or null if its absolute value exceeds `MAX_PLAUSIBLE_CHANGE`."""
    return when(F.abs(change) <= MAX_PLAUSIBLE_CHANGE, change)


def change_histories(changes: DataFrame) -> DataFrame:
    """Return one row per series with `days`, an array of (rate_date, change), oldest first."""
    return changes.groupBy(*SERIES_KEY).agg(collect_history("change").alias("days"))

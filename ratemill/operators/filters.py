"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `df.where(condition)`, but evaluate the referenced columns only once.

    Catalyst pushes a `where` below its input projections and inlines their expressions into the
    condition, once per reference. When casting raw records, that is ten times the work. Exploding
    to one or zero rows gives the same result and is not pushed down.
    """
    emit_if_true = explode(when(condition, array(lit(0))))
    return df.withColumn("_kept", emit_if_true).drop("_kept")

"""Exact medians for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    log,
    shiftright,
    sort_array,
    when,
)

from ratemill.functions.money import median_of_sorted, midpoint
from ratemill.operators.skew import find_hot_keys

MAX_ROWS_PER_SORT = 10_000

# Each bucket spans 1 / this in log space, so its values are within 0.025 percent of each other.
_BUCKETS_PER_LOG_UNIT = 4096


def values_with_median(
    df: DataFrame, group: Sequence[str], value: str, max_sorted: int = MAX_ROWS_PER_SORT
) -> DataFrame:
    """Return each group's values with its exact `median`; `value` must be a positive decimal.

    Each output row represents `count` equal values. Group sizes are checked first: groups are
    sorted as single arrays only if none has more than `max_sorted` rows.
    """
    if find_hot_keys(df, group, max_sorted):
        return _bucketed_median(df, group, value)
    return (
        df.repartition(*group)
        .groupBy(*group)
        .agg(sort_array(collect_list(value)).alias("values"))
        .withColumn("median", median_of_sorted(col("values")))
        .select(*group, explode("values").alias(value), lit(1).alias("count"), "median")
    )


def _bucketed_median(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Compute medians by counting distinct values and sorting only within narrow log buckets.

    Each group has a bounded number of buckets, whose cumulative sizes locate the middle ranks.
    """
    bucket_key = [*group, "_band"]
    group_window = Window.partitionBy(*group)
    value_counts_df = (
        df.groupBy(*group, value)
        .count()
        .withColumn("_band", floor(log(value) * _BUCKETS_PER_LOG_UNIT))
        .repartition(*bucket_key)
    )
    bucket_offsets_df = (
        value_counts_df.groupBy(*bucket_key)
        .agg(F.sum("count").alias("size"))
        .select(
            *bucket_key,
            (F.sum("size").over(group_window.orderBy("_band")) - col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )

    def get_value_at_rank(rank: Column) -> Column:
        last_rank = col("before") + col("within")
        return F.max(
            when(rank.between(last_rank - col("count") + 1, last_rank), col(value))
        )

    median = midpoint(
        F.max("lower").over(group_window), F.max("upper").over(group_window)
    )
    medians_df = (
        value_counts_df.withColumn(
            "within",
            F.sum("count").over(Window.partitionBy(*bucket_key).orderBy(value)),
        )
        .join(bucket_offsets_df, bucket_key)
        .groupBy(*bucket_key)
        .agg(
            get_value_at_rank(shiftright(col("total") + 1, 1)).alias("lower"),
            get_value_at_rank(shiftright("total", 1) + 1).alias("upper"),
        )
        .select(*bucket_key, median.alias("median"))
    )
    return value_counts_df.join(medians_df, bucket_key).drop("_band")

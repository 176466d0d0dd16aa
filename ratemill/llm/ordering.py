"""Prefix sums and lags over a global ordering, without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    get,
    inline,
    lag,
    spark_partition_id,
    struct,
    when,
)

from ratemill.operators.ranking import (
    long_array,
    compute_range_bounds,
    range_bucket_index,
)
from ratemill.operators.skew import get_shuffle_partitions
from ratemill.sources.scratch import Scratch


def with_exclusive_prefix_sum(
    df: DataFrame,
    scratch: Scratch,
    *,
    value: Column,
    order: Sequence[str],
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add column `name`: the sum of `value` over preceding rows in the same `group`, by `order`.

    Rows are range-partitioned, so a large group is spread across many tasks. Each partition sums
    its own rows, and only these subtotals are combined across a group. `order` must have no ties
    within a group. `df` is evaluated twice, once to sample the range bounds.
    """
    partition_key = struct(spark_partition_id().alias("_range"), *group)
    partitioned = scratch.hold(
        df.repartitionByRange(*group, *order).withColumn("_cell", partition_key)
    )

    group_window = Window.partitionBy(*(f"_cell.{column}" for column in group)).orderBy(
        "_cell._range"
    )
    partition_offsets = (
        partitioned.groupBy("_cell")
        .agg(F.sum(value).alias("total"))
        .select(
            "_cell",
            (F.sum("total").over(group_window) - col("total")).alias("_carried"),
        )
    )
    local_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_carried") + F.sum(value).over(local_window) - value
    return (
        partitioned.join(partition_offsets, "_cell")
        .withColumn(name, prefix_sum)
        .drop("_cell", "_carried")
    )


def with_cyclic_lag(df: DataFrame, *, key: str, value: str, name: str) -> DataFrame:
    """Add column `name`: the previous row's `value` by `key`. The first row wraps around to the last.

    `key` must be a unique long. Rows are range-partitioned at its quantiles, and the last row of
    each range is replicated to the next range, so the values are shuffled only once.
    """
    upper_bounds = compute_range_bounds(df, key, get_shuffle_partitions(df))
    if not upper_bounds:
        return df.withColumn(name, col(value))
    own_range = expr("struct(_home AS _range, false AS _guest)")
    next_range = expr(
        f"struct((_home + 1) % {len(upper_bounds)} AS _range, true AS _guest)"
    )
    is_last = get(long_array(upper_bounds), col("_home")) == col(key)
    target_ranges = when(is_last, array(own_range, next_range)).otherwise(
        array(own_range)
    )
    window = Window.partitionBy("_range").orderBy(desc("_guest"), key)
    return (
        df.withColumn("_home", range_bucket_index(key, upper_bounds))
        .select(*df.columns, inline(target_ranges))
        .repartitionById(len(upper_bounds), "_range")
        .withColumn(name, lag(value).over(window))
        .filter(~col("_guest"))
        .drop("_range", "_guest")
    )

"""Rank rows within a group without sorting the whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    ceil,
    coalesce,
    col,
    expr,
    get,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    substring,
    when,
)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    Spark also applies this limit on the map side, so each task shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def compute_range_bounds(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the upper bounds of at most `num_ranges` similarly sized ranges of an integer `key`."""
    percentiles = expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges + 1))})"
    )
    quantiles, max_key = df.agg(
        percentile_approx(key, percentiles, 20 * num_ranges), F.max(key)
    ).first()
    return [] if max_key is None else sorted({*quantiles[:-1], max_key})


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal of longs from a single SQL expression, regardless of its length."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def range_bucket_index(key: str, upper_bounds: Sequence[int]) -> Column:
    """Binary search the bounds from `compute_range_bounds` for the 0-based range index of `key`."""
    bounds_array = long_array(upper_bounds)
    strides = [1 << bit for bit in range(len(upper_bounds).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(get(bounds_array, next_index - 1) < col(key), next_index).otherwise(
            index
        )

    return aggregate(lit(strides), lit(0), advance)


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], *, band: Column
) -> DataFrame:
    """Add `place`, the 1-based row number within each group.

    `band` is a non-null bucket expression consistent with `order`: rows in lower buckets sort
    first. Rows are numbered within their bucket and then offset, so only a group's bucket counts
    are processed in a single task.
    """
    bucketed_df = df.withColumn("_band", band)
    bucket_key = [*group, "_band"]
    running_count = F.sum("count").over(Window.partitionBy(*group).orderBy("_band"))
    offsets_df = (
        bucketed_df.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, (running_count - col("count")).alias("_before"))
    )
    return (
        bucketed_df.withColumn(
            "_within",
            F.row_number().over(Window.partitionBy(*bucket_key).orderBy(*order)),
        )
        .join(offsets_df.hint("merge"), bucket_key)
        .withColumn("place", (col("_before") + col("_within")).cast("int"))
        .drop("_band", "_before", "_within")
    )


def rank_by_change(df: DataFrame, group: Sequence[str], change_col: str) -> DataFrame:
    """Rank each group's currencies by `change_col` descending, nulls last, breaking ties by code.

    Pegged currencies all tie at zero, so the zero and null buckets are split by code prefix.
    """
    change = col(change_col)
    magnitude = signum(change) * ceil(log1p(F.abs(change)) * 64)
    band = struct(
        coalesce(-magnitude.cast("int"), lit(2**31 - 1)).alias("size"),
        when(change != 0, "").otherwise(substring("currency_code", 1, 2)).alias("code"),
    )
    return with_row_number(
        df, group, [change.desc_nulls_last(), asc("currency_code")], band=band
    )

"""Salting, broadcast and repartitioning helpers for skewed keys and small inputs."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

# Maximum number of salt buckets per key.
MAX_SPLITS = 4096
_LOOKUPS_PER_LANE = 10_000
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")

# A scan gets at most one task per 4 MiB, so below this size half of the cores would be idle.
_SMALL_INPUT_BYTES_PER_CORE = 2 * 1024 * 1024
# A tiny input needs only a few tasks; spreading it over every core of a large cluster is wasteful.
_LOW_TASK_COUNT = 8
_MIN_BYTES_PER_TASK = 64 * 1024
# Number of rate rows that a task can comfortably sort in memory.
_SORTED_ROWS_PER_TASK = 1_000_000


def with_group_aggregate(
    df: DataFrame,
    source: DataFrame,
    *,
    key: Sequence[str],
    split_by: str,
    name: str,
    partial: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add a per-`key` aggregate of `source` to `df` using a salted two-stage aggregation.

    Each key is salted by the hash of `split_by`, so no task processes all of a key's rows.
    `partial` aggregates each salt bucket, `combine` merges a key's partial results, and the result
    is joined back on the salted key. A row is kept if `source` has a row with the same key and
    `split_by` value.
    """
    salt = pmod(xxhash64(split_by), lit(MAX_SPLITS))
    aggregated_df = (
        source.groupBy(*key, salt.alias("_slice"))
        .agg(partial.alias(name))
        .withColumn(name, combine(name).over(Window.partitionBy(*key)))
    )
    return (
        df.withColumn("_slice", salt)
        .join(aggregated_df, [*key, "_slice"])
        .drop("_slice")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure `df` and return whether it is within the session's broadcast threshold.

    Spark cannot tell that an aggregate is small until it has started shuffling the other side.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold <= 0:
        return False
    var_length_cols = (
        name
        for name, data_type in df.dtypes
        if data_type.startswith(_VARIABLE_LENGTH_TYPES)
    )
    concatenated = concat_ws(
        "", *(col(name).cast("string") for name in var_length_cols)
    )
    (size_bytes,) = df.agg(
        F.sum(octet_length(concatenated) + 8 * (len(df.columns) + 1))
    ).first()
    return (size_bytes or 0) <= threshold


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast `df` in a join based on file size statistics alone."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def collect_if_broadcastable(df: DataFrame) -> pa.Table | None:
    """Collect a fixed-width `df` in one pass, or return None if it is too large to broadcast."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    max_rows = threshold // (8 * (len(df.columns) + 1))
    if max_rows <= 0:
        return None
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def find_hot_keys(df: DataFrame, key: Sequence[str], rows_per_lane: int) -> pa.Table:
    """Return the keys with more than `rows_per_lane` rows, with their salt bucket count in `lanes`.

    Only the `MAX_SPLITS` hottest keys are collected, so the result is small regardless of the size
    of `df`. Any other key has less than 1 / `MAX_SPLITS` of the rows, which one task can handle.
    """
    return _collect_salt_counts(df.groupBy(*key).count(), key, rows_per_lane)


def salted_join(
    skewed_df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    split_by: Sequence[str],
    rows_per_lane: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `skewed_df`.

    `split_by` determines each row's salt, and matching rows of `other` are replicated for every
    salt value. Unlike adaptive query execution (AQE), this also helps when a join has a small input
    but a large output. Pass `counts`, with a precomputed `count` per key, to avoid an extra pass.
    """
    counts = skewed_df.groupBy(*key).count() if counts is None else counts
    hot_keys = _collect_salt_counts(counts, key, rows_per_lane)
    if not hot_keys:
        return skewed_df.join(other, [*key], how)
    hot_keys_df = broadcast(skewed_df.sparkSession.createDataFrame(hot_keys))
    num_salts = coalesce("lanes", lit(1))
    salted_df = skewed_df.join(hot_keys_df, [*key], "left").withColumn(
        "_lane", pmod(F.hash(*split_by), num_salts)
    )
    replicated_df = other.join(hot_keys_df, [*key], "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    salted_key = [*key, "_lane"]
    repartitioned_df = replicated_df.drop("lanes").repartition(
        get_shuffle_partitions(other), *salted_key
    )
    return salted_df.drop("lanes").join(repartitioned_df, salted_key, how).drop("_lane")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    split_by: Sequence[str],
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one row per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted by `split_by`.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(
        df, lookup_df, [key], how, split_by=split_by, rows_per_lane=_LOOKUPS_PER_LANE
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to `repartition` stops AQE from coalescing partitions that are small in
    bytes but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(df: DataFrame) -> int:
    """Count the rows of `df` and return a partition count that keeps each task's sort small.

    AQE sizes partitions by compressed bytes and never exceeds `get_shuffle_partitions` tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / _SORTED_ROWS_PER_TASK))


def repartition_small_input(df: DataFrame, *split_by: str) -> DataFrame:
    """Repartition an input that is too small to use every core, ahead of expensive processing.

    A few megabytes of compressed JSON take seconds to parse, and one feed expands to hundreds of
    days. Larger inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    if size_bytes >= num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(
        min(num_cores, _LOW_TASK_COUNT + size_bytes // _MIN_BYTES_PER_TASK), *split_by
    )


def _collect_salt_counts(
    counts: DataFrame, key: Sequence[str], rows_per_lane: int
) -> pa.Table:
    num_salts = least(ceil(col("count") / rows_per_lane), lit(MAX_SPLITS)).cast("int")
    hot_keys_df = (
        counts.filter(col("count") > rows_per_lane)
        .orderBy(desc("count"))
        .limit(MAX_SPLITS)
    )
    return hot_keys_df.select(*key, num_salts.alias("lanes")).toArrow()


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

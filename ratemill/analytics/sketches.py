"""Approximate data profiling with mergeable sketches, which use bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    exists,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    trunc,
    xxhash64,
)

from ratemill.operators.series import known_changes
from ratemill.schemas import FACT_KEY, SERIES_KEY
from ratemill.sources.scratch import materialize

PERCENTILES = (1, 5, 50, 95, 99)

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14


def estimate_change_quantiles(facts: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate the median and tail percentiles of each currency's daily change across all feeds.

    Each estimate is an observed value, with a relative rank error of at most 1 / `accuracy`.
    """
    changes = known_changes(facts)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    col_names = [f"p{percentile:02d}" for percentile in PERCENTILES]
    quantiles = changes.groupBy("currency_code").agg(
        count("*").alias("observations"),
        percentile_approx("pct_change", probabilities, accuracy).alias("values"),
    )
    quantiles = materialize(quantiles, "change-quantiles")
    if not quantiles.filter(exists("values", _exceeds_double_precision)).isEmpty():
        quantiles = _restore_decimal_precision(quantiles, changes)
    percentile_cols = (
        get("values", index).alias(name) for index, name in enumerate(col_names)
    )
    return quantiles.select("currency_code", "observations", *percentile_cols)


def estimate_load_size(staged: DataFrame) -> DataFrame:
    """Count staged rows and estimate distinct facts and series, per month and overall ('all').

    The total merges the monthly HyperLogLog sketches, so the input is scanned only once.
    """
    monthly_sketches = (
        staged.dropna(subset=FACT_KEY)
        .groupBy(trunc("rate_date", "month").alias("month"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg(xxhash64(*FACT_KEY), _HLL_BITS).alias("facts"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), _HLL_BITS).alias("series"),
        )
    )
    rollup_keys = array(date_format("month", "yyyy-MM"), lit("all"))
    zero_total_row = staged.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("rate_month"), lit(0).alias("deliveries")
    )
    return (
        monthly_sketches.withColumn("rate_month", explode(rollup_keys))
        .unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("rate_month")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("facts")).alias("distinct_facts"),
            hll_sketch_estimate(hll_union_agg("series")).alias("distinct_series"),
        )
    )


def find_frequent_series(staged: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the series that account for at least `min_share` of staged rows, with their counts.

    A frequent-items sketch yields at most 2 / `min_share` candidates, few enough to broadcast, and
    a second scan counts only those. Shuffle size is independent of the number of series.
    """
    series = staged.filter(isnotnull("currency_code")).select(
        struct(*SERIES_KEY).alias("series")
    )
    candidates = series.freqItems(["series"], support=min_share / 2).select(
        explode("series_freqItems").alias("candidate")
    )
    counts = (
        series.join(
            broadcast(candidates), col("series") == col("candidate"), "left_semi"
        )
        .groupBy("series")
        .agg(count("*").alias("deliveries"))
        .withColumn("total_rows", series.agg(count("*")).scalar())
    )
    frequent_series = counts.filter(col("deliveries") / col("total_rows") >= min_share)
    return frequent_series.select("series.*", "deliveries", "total_rows")


def _exceeds_double_precision(change: Column) -> Column:
    return F.abs(change) >= 10**11


def _restore_decimal_precision(quantiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Look up the exact decimals for quantiles that lost precision as doubles in the sketch."""
    exact_values = (
        changes.filter(_exceeds_double_precision(col("pct_change")))
        .groupBy("currency_code", col("pct_change").cast("double").alias("as_double"))
        .agg(F.min("pct_change").alias("exact"))
    )
    value_with_position = struct("place", coalesce("exact", "value").alias("value"))
    return (
        quantiles.select("*", posexplode("values").alias("place", "value"))
        .withColumn("as_double", col("value").cast("double"))
        .join(exact_values, ["currency_code", "as_double"], "left")
        .groupBy("currency_code", "observations")
        .agg(sort_array(collect_list(value_with_position))["value"].alias("values"))
    )

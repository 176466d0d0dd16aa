"""K-means clustering of all series by drift and volatility.

A few series are outliers, so a single k-means run often converges to a poor local optimum, and each
restart would cost another dozen passes over the data. Restarts therefore run on a bounded-size
histogram of the points, and the best result is refined with Lloyd iterations over the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    hypot,
    lit,
    rint,
    sqrt,
    stddev_pop,
    struct,
)

from ratemill.models.changes import float_changes, null_if_implausible
from ratemill.schemas import SERIES_KEY
from ratemill.sources.scratch import materialize

FEATURES = {"x": "avg_daily_pct", "y": "volatility"}

# Histogram cells have equal width on an asinh scale. A standardised value is at most the square
# root of the number of series, so even 10 ** 12 series fall into fewer than 470 by 470 cells.
_CELLS_PER_UNIT = 16
_RESTARTS = 40
_CONVERGENCE_TOLERANCE = 0.001
_TICKS_PER_PERCENT = 10_000


def cluster_series(
    facts: DataFrame, num_clusters: int = 4, min_observations: int = 20, seed: int = 0
) -> DataFrame:
    """Return each series' mean and standard deviation of plausible changes, and its `cluster_id`.

    Both features are standardised before computing distances. Cluster ids increase with volatility.
    There are fewer than `num_clusters` clusters only if there are fewer distinct points.
    """
    profiles = materialize(series_profiles(facts, min_observations), "series-profiles")
    points = _standardise_features(profiles)
    centres = _run_lloyd_iterations(
        points, _choose_initial_centres(points, num_clusters, seed), num_clusters
    )
    return points.select(
        *profiles.columns, _nearest_centre(centres)["id"].alias("cluster_id")
    )


def series_profiles(facts: DataFrame, min_observations: int) -> DataFrame:
    """Compute drift and volatility from exact integer sums, so equal series get equal features."""
    ticks = rint(null_if_implausible(col("change")) * _TICKS_PER_PERCENT).cast("long")
    sums = (
        float_changes(facts)
        .withColumn("ticks", ticks)
        .groupBy(*SERIES_KEY)
        .agg(
            count("ticks").alias("n"),
            F.sum("ticks").cast("decimal(18,0)").alias("sum"),
            F.sum(col("ticks") * col("ticks")).cast("decimal(18,0)").alias("squares"),
        )
    )
    n, total = col("n"), col("sum")
    variance = (n * col("squares") - total * total).cast("double") / (n * (n - 1))
    return sums.filter(n >= max(min_observations, 2)).select(
        *SERIES_KEY,
        (total.cast("double") / (n * _TICKS_PER_PERCENT)).alias("avg_daily_pct"),
        (sqrt(variance) / _TICKS_PER_PERCENT).alias("volatility"),
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    moments = profiles.agg(*(struct(avg(c), stddev_pop(c)) for c in FEATURES.values()))
    return profiles.withColumns(
        {
            axis: (col(name) - mean) / stddev if stddev else lit(0.0)
            for (axis, name), (mean, stddev) in zip(FEATURES.items(), moments.first())
        }
    )


def _choose_initial_centres(
    points: DataFrame, num_clusters: int, seed: int
) -> list[tuple[float, float]]:
    """Return the lowest-cost centres from k-means restarts on count-weighted histogram cells."""
    cell_key = (floor(asinh(axis) * _CELLS_PER_UNIT) for axis in FEATURES)
    histogram = points.groupBy(*cell_key).agg(count("*"), avg("x"), avg("y"))
    cells = np.array(sorted(histogram.collect()))
    if len(cells) == 0:
        return [(0.0, 0.0)]
    rng = np.random.default_rng(seed)
    k = min(num_clusters, len(cells))
    runs = (
        _weighted_k_means(cells[:, 3:], cells[:, 2], k, rng) for _ in range(_RESTARTS)
    )
    return min(runs)[1]


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[tuple[float, float]]]:
    """Return the cost and centres of a run seeded by k-means++ (Arthur and Vassilvitskii, 2007)."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    while True:
        labels = squared_distances(centres).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        prev_centres, centres = centres, member_weights @ cells / member_weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(prev_centres, centres):
            break
    return weights @ squared_distances(centres).min(axis=1), list(
        map(tuple, centres.tolist())
    )


def _run_lloyd_iterations(
    points: DataFrame, centres: list[tuple[float, float]], num_clusters: int
) -> list[tuple[float, float]]:
    """Run Lloyd iterations until the fraction of reassigned points is within tolerance.

    While there are too few clusters, the point farthest from its centre seeds a new one.
    """
    prev_centres = None
    while True:
        nearest = col("nearest")
        is_reassigned = (
            lit(True)
            if prev_centres is None
            else nearest["id"] != _nearest_centre(prev_centres)["id"]
        )
        cluster_stats = (
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy(nearest["id"])
            .agg(
                avg("x").alias("x"),
                avg("y").alias("y"),
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
                ((F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))).alias(
                    "divisible"
                ),
                F.max(struct(nearest["distance"], "x", "y")).alias("farthest"),
            )
            .collect()
        )
        seed_candidates = [
            row.farthest
            for row in cluster_stats
            if row.divisible and len(cluster_stats) < num_clusters
        ]
        if seed_candidates:
            prev_centres = None
            centres = [
                (point.x, point.y) for point in [*cluster_stats, max(seed_candidates)]
            ]
        elif sum(row.moved for row in cluster_stats) > _CONVERGENCE_TOLERANCE * sum(
            row.size for row in cluster_stats
        ):
            prev_centres = centres
            centres = [(row.x, row.y) for row in cluster_stats]
        else:
            break
    return prev_centres or centres


def _nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Return the `distance` and `id` of each row's nearest centre. Id 0 is the least volatile."""
    candidates = (
        struct(
            hypot(col("x") - x, col("y") - y).alias("distance"),
            lit(cluster_id).alias("id"),
        )
        for cluster_id, (x, y) in enumerate(
            sorted(centres, key=lambda centre: centre[::-1])
        )
    )
    return array_min(array(*candidates))

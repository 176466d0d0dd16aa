"""Co-movement of currencies within a feed: pairwise correlations and blocs of linked currencies.

A self-join of the changes would produce a row for every pair on every date. Instead, each series is
shuffled as a single row, and a task computes the moments of all its pairs with a few matrix
products. Feeds with many currencies are split into blocks and each task processes one tile (a pair
of blocks), so task size is independent of feed size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from ratemill.models.changes import change_histories, float_changes
from ratemill.operators.components import component_roots
from ratemill.operators.skew import get_shuffle_partitions, with_group_aggregate
from ratemill.schemas import SERIES_KEY
from ratemill.sources.scratch import Scratch, materialize
from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SIZE = 256

# A variance this small relative to its sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-4


def change_correlation(
    facts: DataFrame, min_observations: int = 20, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the Pearson correlation of changes for each pair of series in a feed.

    Only dates common to both series are used, and a pair needs at least `min_observations` of them.
    The correlation is null if either series is constant over those dates.
    """

    def compute_pair_correlations(tile: pa.Table) -> pa.Table:
        tile, left, right, observations, correlation = _correlate_tile(
            tile, min_observations
        )
        return pa.table(
            {
                "feed_id": tile["feed_id"].take(left),
                "code_a": tile["currency_code"].take(left),
                "code_b": tile["currency_code"].take(right),
                "observations": observations,
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )

    return _group_into_tiles(facts, min_observations, block_size).applyInArrow(
        compute_pair_correlations,
        "feed_id long, code_a string, code_b string, observations long, correlation double",
    )


def currency_blocs(
    facts: DataFrame,
    min_correlation: float = 0.9,
    min_observations: int = 20,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each series to a bloc: a connected component of highly correlated series.

    A bloc is identified by its lowest currency code. Each tile emits one edge per series rather
    than one per correlated pair, which preserves connectivity.
    """

    def build_spanning_edges(tile: pa.Table) -> pa.Table:
        tile, left, right, _, correlation = _correlate_tile(tile, min_observations)
        is_correlated = np.round(correlation, 6) >= min_correlation
        roots = _label_connected_components(
            len(tile), left[is_correlated], right[is_correlated]
        )
        codes = tile["currency_code"]
        return pa.table(
            {"feed_id": tile["feed_id"], "node": codes, "parent": codes.take(roots)}
        )

    edges = _group_into_tiles(facts, min_observations, block_size).applyInArrow(
        build_spanning_edges, "feed_id long, node string, parent string"
    )
    with Scratch(facts.sparkSession) as scratch:
        roots = component_roots(edges, ["feed_id"], scratch)
        members = (
            facts.select(*SERIES_KEY)
            .distinct()
            .join(roots.withColumnRenamed("node", "currency_code"), SERIES_KEY, "left")
            .select(*SERIES_KEY, coalesce("parent", "currency_code").alias("bloc_code"))
        )
        members = materialize(members, "blocs")
    members_with_size = _with_series_count(
        members, members, ["feed_id", "bloc_code"], "bloc_size"
    )
    return members_with_size.select(*SERIES_KEY, "bloc_code", "bloc_size")


def _group_into_tiles(
    facts: DataFrame, min_observations: int, block_size: int
) -> GroupedData:
    """Group series histories into tiles so each pair in a feed is assigned to exactly one tile."""
    histories = change_histories(float_changes(facts)).where(
        F.size("days") >= min_observations
    )
    num_blocks = ceil(col("feed_size") / block_size).cast("int")
    tile_key = ["feed_id", "low_block", "high_block"]
    return (
        _with_series_count(
            histories, facts.select(*SERIES_KEY).distinct(), ["feed_id"], "feed_size"
        )
        .select(
            *SERIES_KEY,
            col("days.rate_date").alias("dates"),
            col("days.change").alias("changes"),
            pmod(F.hash("currency_code"), num_blocks).alias("block"),
            explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
        )
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .repartition(get_shuffle_partitions(facts), *tile_key)
        .groupBy(*tile_key)
    )


def _with_series_count(
    df: DataFrame, series: DataFrame, key: list[str], name: str
) -> DataFrame:
    return with_group_aggregate(
        df,
        series,
        key=key,
        split_by="currency_code",
        name=name,
        partial=count("*"),
        combine=F.sum,
    )


def _correlate_tile(tile: pa.Table, min_observations: int) -> tuple:
    """Return the tile sorted by code, and each pair's row indices, count and correlation."""
    tile = tile.sort_by("currency_code")
    present, values = _build_tile_matrices(tile)
    counts = present @ present.T
    block = tile["block"].to_numpy()
    on_diagonal = tile["low_block"][0] == tile["high_block"][0]
    is_tile_pair = on_diagonal | (block[:, None] != block)
    left, right = np.nonzero(np.triu(is_tile_pair & (counts >= min_observations), 1))

    n = counts[left, right]
    symmetric_idx = np.array([left, right]), np.array([right, left])
    sums = (values @ present.T)[symmetric_idx]
    sum_squares = (values**2 @ present.T)[symmetric_idx]
    centred_squares = sum_squares - sums**2 / n
    comoment = (values @ values.T)[left, right] - sums[0] * sums[1] / n
    for pair in np.flatnonzero(
        (centred_squares < sum_squares * _CANCELLATION_THRESHOLD).any(axis=0)
    ):
        rows = [left[pair], right[pair]]
        centred_squares[:, pair], comoment[pair] = _two_pass_moments(
            values[rows][:, present[rows].all(axis=0)]
        )

    scale = np.sqrt(centred_squares[0] * centred_squares[1])
    correlation = np.divide(
        comoment, scale, out=np.full_like(comoment, np.nan), where=scale > 0
    )
    return tile, left, right, n.astype(np.int64), np.clip(correlation, -1, 1)


def _build_tile_matrices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build two series-by-date matrices: a 0/1 presence mask and the median-centred changes."""
    dates = tile["dates"].combine_chunks()
    changes = tile["changes"].combine_chunks()
    unique_dates, date_idx = np.unique(
        dates.flatten().cast(pa.int32()).to_numpy(), return_inverse=True
    )
    values = np.full((len(tile), len(unique_dates)), np.nan)
    values[dates.value_parent_indices().to_numpy(), date_idx] = (
        changes.flatten().to_numpy()
    )
    median_idx = dates.value_lengths().to_numpy()[:, None] // 2
    medians = np.take_along_axis(np.sort(values, axis=1), median_idx, axis=1)
    return 1.0 - np.isnan(values), np.nan_to_num(values - medians)


def _two_pass_moments(pair: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the centred sums of squares and cross products, exactly 0 for a constant row."""
    shifted = pair - pair[:, :1]
    centred = shifted - shifted.mean(axis=1, keepdims=True)
    return (centred**2).sum(axis=1), centred[0] @ centred[1]


def _label_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of `size` nodes with the lowest node index in its connected component."""
    labels = np.arange(size)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels

"""The share of variance in a feed's recent changes that is explained by one common factor.

A feed may have any number of currencies, but the period has a fixed number of days. Any set of
currencies can therefore be reduced to at most that many vectors with the same principal variances:
the triangular factor of their QR decomposition. Each task applies this reduction to its part of a
feed before the shuffle, as a map-side partial aggregation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ratemill.models.changes import null_if_implausible
from ratemill.operators.series import recent_changes
from ratemill.schemas import SERIES_KEY
from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 256
_PARTIAL_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "currencies": pa.int64(),
        "published": pa.binary(),
        "vectors": pa.binary(),
    }
)
_FACTOR_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "date_count": pa.int64(),
        "currencies": pa.int64(),
        "factor_variance": pa.float64(),
        "explained_share": pa.float64(),
    }
)


def common_factor(
    facts: DataFrame, days: int = 90, min_dates: int = 20, min_currencies: int = 2
) -> DataFrame:
    """Compute the first principal component's variance and explained variance ratio per feed.

    Uses the changes from the last `days` days, treating missing or implausible ones as 0. A high
    ratio means that all currencies move together, i.e. the home currency is moving against them.
    """
    change = coalesce(null_if_implausible(col("pct_change").cast("double")), lit(0.0))
    series = (
        recent_changes(facts, days)
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("age", change.alias("move"))).alias("days"))
        .select(
            "feed_id", col("days.age").alias("ages"), col("days.move").alias("moves")
        )
    )
    return (
        series.sortWithinPartitions("feed_id")
        .mapInArrow(
            partial(_reduce_series_to_partials, width=days + 1),
            from_arrow_schema(_PARTIAL_SCHEMA),
        )
        .repartition("feed_id")
        .sortWithinPartitions("feed_id")
        .mapInArrow(_reduce_partials_to_factors, from_arrow_schema(_FACTOR_SCHEMA))
        .where((col("date_count") >= min_dates) & (col("currencies") >= min_currencies))
    )


@dataclass
class _Share:
    """Partial aggregate over a subset of a feed's currencies.

    `published` masks the days on which any of them has a row. `vectors` has one column per day.
    """

    feed_id: int
    currencies: int
    published: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        if len(self.vectors) > len(self.published):
            self.vectors = np.linalg.qr(self.vectors, mode="r")

    def merged(self, other: "_Share") -> "_Share":
        vectors = np.vstack([self.vectors, other.vectors])
        num_currencies = self.currencies + other.currencies
        return _Share(
            self.feed_id, num_currencies, self.published | other.published, vectors
        )

    def packed(self) -> tuple:
        return (
            self.feed_id,
            self.currencies,
            self.published.tobytes(),
            self.vectors.tobytes(),
        )

    def factor(self) -> tuple:
        vectors = self.vectors[:, self.published]
        num_dates = vectors.shape[1]
        centred = vectors - vectors.mean(axis=1, keepdims=True)
        eigenvalues = np.linalg.svd(centred, compute_uv=False) ** 2
        if eigenvalues.sum() <= 1e-24 * (vectors**2).sum():
            # The changes are constant, so only floating-point noise remains after centring.
            return self.feed_id, num_dates, self.currencies, 0.0, None
        variance = eigenvalues[0] / (num_dates - 1)
        explained_share = eigenvalues[0] / eigenvalues.sum()
        return self.feed_id, num_dates, self.currencies, variance, explained_share


def _reduce_series_to_partials(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    def build_partials() -> Iterator[_Share]:
        for batch in batches:
            ages = batch["ages"]
            indices = ages.value_parent_indices().to_numpy(), ages.flatten().to_numpy()
            matrix = np.full((len(batch), width), np.nan)
            matrix[indices] = batch["moves"].flatten().to_numpy()
            feed_ids, starts = np.unique(batch["feed_id"].to_numpy(), return_index=True)
            for feed_id, rows in zip(feed_ids.tolist(), np.split(matrix, starts[1:])):
                missing = np.isnan(rows)
                yield _Share(
                    feed_id, len(rows), ~missing.all(axis=0), np.where(missing, 0, rows)
                )

    return _to_record_batches(
        map(_Share.packed, _merge_partials_by_feed(build_partials())), _PARTIAL_SCHEMA
    )


def _reduce_partials_to_factors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def decode_partials() -> Iterator[_Share]:
        for batch in batches:
            for row in batch.to_pylist():
                published = np.frombuffer(row["published"], bool)
                vectors = np.frombuffer(row["vectors"]).reshape(-1, len(published))
                yield _Share(row["feed_id"], row["currencies"], published, vectors)

    return _to_record_batches(
        map(_Share.factor, _merge_partials_by_feed(decode_partials())), _FACTOR_SCHEMA
    )


def _merge_partials_by_feed(partials: Iterator[_Share]) -> Iterator[_Share]:
    """Merge partial aggregates sorted by feed, holding one feed's vectors in memory at a time."""
    for _, feed_partials in groupby(partials, attrgetter("feed_id")):
        yield reduce(_Share.merged, feed_partials)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)

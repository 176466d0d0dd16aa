"""Approximate nearest neighbour search by Euclidean distance, with a vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so shards are balanced regardless of the vector
distribution. Queries are partitioned into blocks the same way. Each block searches every shard's
tree, and the per-shard top-k results are merged. Nothing is broadcast.

Vectors that are null or zero, or have a null or non-finite component, are excluded. Vectors of
different dimensions are never compared. See `deduplicate_by_key` for null and duplicate ids.
Columns other than `vec_id` and `embedding` are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    exists,
    expr,
    forall,
    pmod,
    size,
    xxhash64,
)

from ratemill.llm.corpus import deduplicate_by_key
from ratemill.llm.vantage_tree import NearestNeighbours, VantageTree, build_tree
from ratemill.operators.ranking import top_per_group
from ratemill.operators.skew import lookup_join, get_shuffle_partitions
from ratemill.sources.scratch import materialize

_VECTOR_BLOCK_SCHEMA = (
    "dimensions int, part long, parts long, ids binary, vectors binary"
)


def build_index(
    vectors: DataFrame, *, shard_values: int = 1 << 19, leaf_size: int = 64
) -> DataFrame:
    """Build a storable index with one serialized tree per shard of about `shard_values` components."""

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(*_as_matrix(shard), leaf_size)
        tree_columns = {"radii": [tree.radii.tobytes()], "leaf_size": [leaf_size]}
        return pa.table(
            {**_serialize_vector_block(shard, tree.ids, tree.vectors), **tree_columns}
        )

    schema = f"{_VECTOR_BLOCK_SCHEMA}, radii binary, leaf_size long"
    return materialize(
        _partition_vectors(vectors, shard_values).applyInArrow(
            build_shard_tree, schema
        ),
        "index",
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    factor: float = 4.0,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's top `k` as `query_id`, 1-based `rank`, `vec_id` and distance `score`.

    The search is exact when `factor` is 1. Larger values prune more, and each distance is at most
    `factor` times the true distance at that rank. A query never matches its own id, ties are broken
    by the smaller id, and a query gets fewer than `k` rows only if there are fewer candidates.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be at least 1")

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table(_serialize_vector_block(block, *_as_matrix(block)))

    blocks = materialize(
        _partition_vectors(queries, block_values).applyInArrow(
            serialize_block, _VECTOR_BLOCK_SCHEMA
        ),
        "queries",
    )
    join_keys = ["dimensions", "shard", "block"]
    trees = _replicate_across_partitions(index, blocks, "shard", "block")
    query_blocks = _replicate_across_partitions(
        blocks, index, "block", "shard"
    ).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    num_partitions = get_shuffle_partitions(index)
    candidates = (
        trees.repartition(num_partitions, *join_keys)
        .join(
            query_blocks.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .mapInArrow(
            partial(_search_batches, k, factor),
            "query_id long, vec_id long, score double",
        )
    )
    top_k = top_per_group(candidates, ["query_id"], [asc("score"), asc("vec_id")], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _partition_vectors(vectors: DataFrame, values_per_part: int) -> GroupedData:
    """Group valid vectors by `dimensions` and `part`, one of `parts` hash buckets for that length."""
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_vectors = (
        deduplicate_by_key(typed_vectors, "vec_id", ["embedding"])
        .filter(is_finite & exists("embedding", lambda component: component != 0))
        .withColumn("dimensions", size("embedding"))
    )
    n_parts = ceil(F.sum("dimensions") / values_per_part).alias("parts")
    part_counts = materialize(valid_vectors.groupBy("dimensions").agg(n_parts), "parts")
    return (
        lookup_join(valid_vectors, part_counts, "dimensions", split_by=["vec_id"])
        .withColumn("part", pmod(xxhash64("vec_id"), col("parts")))
        .groupBy("dimensions", "part")
    )


def _replicate_across_partitions(
    df: DataFrame, other_df: DataFrame, part_col: str, other_part_col: str
) -> DataFrame:
    """Rename `part` to `part_col` and replicate rows per `other_df` part with equal `dimensions`."""
    part_counts = other_df.select("dimensions", "parts").distinct()
    renamed = df.drop("parts").withColumnRenamed("part", part_col)
    return (
        lookup_join(renamed, part_counts, "dimensions", split_by=[part_col])
        .withColumn(other_part_col, expr("explode(sequence(0L, parts - 1))"))
        .drop("parts")
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _serialize_vector_block(
    table: pa.Table, ids: np.ndarray, vectors: np.ndarray
) -> dict:
    key_columns = {name: table[name][:1] for name in ("dimensions", "part", "parts")}
    return {**key_columns, "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]}


def _search_batches(
    k: int, factor: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            ids, query_ids = (
                np.frombuffer(row[name], np.int64) for name in ("ids", "query_ids")
            )
            vectors, queries = (
                np.frombuffer(row[name]).reshape(-1, row["dimensions"])
                for name in ("vectors", "queries")
            )
            tree = VantageTree(
                ids, vectors, np.frombuffer(row["radii"]), row["leaf_size"]
            )
            nearest = NearestNeighbours(query_ids, queries, k)
            tree.search(nearest, factor)
            hit_indices = np.nonzero(nearest.distances < np.inf)
            columns = [
                query_ids[hit_indices[0]],
                nearest.ids[hit_indices],
                nearest.distances[hit_indices],
            ]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

"""Test vantage-point tree search against brute force."""

import numpy as np
import pytest

from ratemill.llm import queries
from ratemill.llm.neighbours import build_index, find_nearest_neighbours
from ratemill.llm.vantage_tree import NearestNeighbours, build_tree
from tests.compare import rows
from tests.llm.corpora import add_colliding_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        query = np.array(vectors[query_id])
        candidates = sorted(
            (float(np.linalg.norm(query - vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        ranked = enumerate(candidates[:k], 1)
        neighbours += [
            (query_id, rank, vec_id, pytest.approx(distance))
            for rank, (distance, vec_id) in ranked
        ]
    return neighbours


def test_factor_one_is_exact_across_shards_and_blocks_with_ties_and_invalid_rows(
    spark, as_if_large
):
    grid = np.random.default_rng(1).integers(1, 6, (400, 3)).astype(float).tolist()
    valid = dict(enumerate(grid + [[2.0, 2.0, 2.0]] * 200, -50)) | {
        900: [1.0],
        930: [5.0],
    }
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [1.0, -np.inf, 1.0],
    ]
    entries = [*valid.items(), *enumerate(invalid, 990), (None, grid[0]), (0, valid[0])]
    vectors_df = add_colliding_columns(spark.createDataFrame(entries, VECTORS_SCHEMA))

    index = build_index(vectors_df, shard_values=500, leaf_size=4)
    query_df = vectors_df.filter("vec_id % 10 = 0 OR vec_id > 980")
    neighbours_df = find_nearest_neighbours(
        index, query_df, k=7, factor=1, block_values=80
    )
    assert index.count() == 5
    assert rows(neighbours_df) == brute_force_neighbours(
        valid, [vec_id for vec_id in valid if vec_id % 10 == 0], 7
    )


def test_larger_factor_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(2).normal(size=(4000, 6))
    tree = build_tree(np.arange(4000), vectors, leaf_size=8)
    exact, approximate = (
        NearestNeighbours(np.arange(50), vectors[:50], 5) for _ in range(2)
    )
    tree.search(exact, 1)
    tree.search(approximate, 2)
    assert approximate.compared < exact.compared / 2 < 50 * 4000 / 4
    assert (exact.distances <= approximate.distances).all()
    assert (approximate.distances <= 2 * exact.distances).all()


def test_recall_on_sample_data(spark, sample_data):
    embeddings_df = queries.read_table(spark, sample_data, "embeddings")
    vectors = dict(rows(embeddings_df, "vec_id", "embedding"))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = rows(queries.nearest_embeddings(spark, sample_data), "query_id", "vec_id")
    assert len(actual) == len(expected)
    assert len(set(actual) & {(row[0], row[2]) for row in expected}) >= 0.9 * len(
        expected
    )


def test_empty_input_yields_no_neighbours(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df).collect() == []

"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ratemill.llm import near_duplicates, queries
from ratemill.llm.minhash import MinHash
from ratemill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ratemill.sources.scratch import Scratch
from ratemill.statements import statement
from tests.compare import assert_same_table, rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_dirty_documents_df,
    split_words,
)


def brute_force_clusters(texts: dict) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_id, max_id = sorted((component[left], component[right]))
            component = {
                key: min_id if label == max_id else label
                for key, label in component.items()
            }
    return [
        (key, len(shingles[key]), component[key], component[key] == key)
        for key in sorted(texts)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = [f"w{i}" for i in range(403)]
    at_threshold = {
        20: words[:10],
        21: words[:12],
        22: words[300:378],
        23: words[300:403],
    }
    chain = {99 - step: words[20 + 9 * step :][:90] for step in range(20)}
    texts = EDGE_CASE_TEXTS | {
        key: " ".join(value) for key, value in (at_threshold | chain).items()
    }
    texts |= {
        30: "a b c d",
        31: "A\tb  c\nd ",
        32: "a b c d e",
        33: texts[8] + " and more",
    }
    docs = make_dirty_documents_df(spark, texts)
    groups = rows(find_near_duplicate_groups(docs))
    assert groups == brute_force_clusters(texts)
    assert [row[2] for row in groups if row[0] in (21, 23, 31, 32, 99)] == [
        20,
        23,
        30,
        32,
        80,
    ]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (row[0], "clash") for row in groups if row[3]
    ]


def test_matches_brute_force_on_sparse_cluster_spanning_many_blocks(spark, as_if_large):
    rng = random.Random(1)
    variants = [generate_text(1, 100)]
    while len(variants) < 300:
        variants.append(
            apply_random_edits(rng.choice(variants[:40]), rng.randint(0, 4), rng)
        )
    texts = dict(zip(rng.sample(range(10_000), 300), variants))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), block_shingles=8000
    )
    assert rows(groups_df) == brute_force_clusters(texts)


def test_work_scales_linearly_with_cluster_size(spark, monkeypatch):
    rng = random.Random(2)
    original_links = near_duplicates._links
    row_counts = []

    def links_spy(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    rows_per_doc = []
    for size in (500, 4000):
        texts = {
            doc_id: apply_random_edits(generate_text(1, 120), 1, rng)
            for doc_id in range(size)
        }
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, texts), block_shingles=20 * 512
        )
        assert rows(groups_df.agg(F.max("component_id"), count("*"))) == [(0, size)]
        rows_per_doc.append(sum(row_counts) / size)
        row_counts.clear()
    assert rows_per_doc[1] < 1.5 * rows_per_doc[0]


def test_skewed_posting_list_is_spread_across_partitions(spark, as_if_large):
    postings = spark.range(9000).selectExpr(
        "id AS doc_id", "greatest(id, 2999) AS term"
    )
    with Scratch(spark) as scratch:
        joined_df = near_duplicates._join_posting_lists(
            postings, postings.groupBy("term").count(), scratch
        )
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(joined_pdf["doc_id"]) == list(range(9000))
    assert joined_pdf[joined_pdf["count"] == 3000]["task"].value_counts().max() < 1000


def test_match_threshold_is_derived_from_false_negative_rate():
    assert [MinHash(miss=miss_rate).least_matches for miss_rate in (1e-6, 1e-2)] == [
        30,
        40,
    ]
    with pytest.raises(ValueError, match="cannot find"):
        MinHash(coordinates=4)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_corpus_without_words_has_no_duplicates(spark, texts):
    assert rows(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == brute_force_clusters(texts)


def test_sample_groups_match_reference_sql(spark, sample_data):
    expected = run_sql(statement("near_duplicates"), sample_data, ["documents"])
    assert_same_table(queries.near_duplicates(spark, sample_data).toArrow(), expected)

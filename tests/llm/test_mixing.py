"""Test source mixing against hand-computed targets and a running-sum reference for the cutoff."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from ratemill.llm import mixing, queries
from tests.compare import rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_dirty_documents_df,
    split_words,
)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "𝒜", "Ｚ", "b", "B", "", "b"]
    docs = make_documents_df(
        spark, [(n, None, source) for n, source in enumerate(sources)]
    )
    weights = dict(rows(mixing.assign_round_robin_weights(docs, [5, 2, 1])))
    assert weights == {"": 5, "B": 2, "b": 1, "Ｚ": 5, "𝒜": 2, None: 1}


def test_redistributes_excess_and_meets_word_budgets_exactly(spark, as_if_large):
    # Of 1,000 words, "a" is capped at 30; redistributing its excess pushes "b" over its cap of 180.
    sizes = {"a": [4, 6], "b": [20] * 3, "c": [7] * 100, None: [23] * 10}
    entries = [(source, size) for source in sizes for size in sizes[source]]
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, size), name) for n, (name, size) in enumerate(entries)],
    )
    plan = queries.weighted_plan(docs)
    targets = dict(rows(plan, "source", "target"))
    assert targets == pytest.approx(
        {"a": 30, "b": 180, "c": 790 / 6, None: 790 * 5 / 6}
    )

    remaining = {
        source: round(target) % sum(sizes[source]) for source, target in targets.items()
    }
    for row in plan.orderBy(xxhash64("doc_id", lit(0))).collect():
        extra = min(row.size, remaining[row.source])
        remaining[row.source] -= extra
        assert row.taken == round(row.target) // row.source_size * row.size + extra
    assert rows(queries.weighted_plan(docs.repartition(5))) == rows(plan)

    word_counts = Counter()
    for row in mixing.apply_mix(docs, plan).collect():
        assert generate_text(row.doc_id, 23).startswith(
            row.text
        ) and row.n_chars == len(row.text)
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"a": 30, "b": 180, "c": 132, None: 658}


def test_skips_unweighted_sources_and_respects_max_epochs(spark):
    docs = make_documents_df(
        spark,
        [(1, "a b", "wanted"), (2, generate_text(1, 50), "other"), (3, "c", "zero")],
    )
    weight_rows = [("wanted", 1), ("zero", 0), ("absent", 9)]
    weights = spark.createDataFrame(weight_rows, ["source", "weight"])
    plan = mixing.plan_mix(docs, weights, max_epochs=2)
    assert rows(plan, "doc_id", "taken") == [(1, 4), (2, 0), (3, 0)]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, {1: " "}])
def test_single_source_of_edge_cases_is_sampled_exactly_once(spark, texts):
    docs = make_dirty_documents_df(spark, texts)
    plan = queries.weighted_plan(docs)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in sorted(texts.items())]
    assert rows(plan, "doc_id", "size") == rows(plan, "doc_id", "taken") == sizes
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    expected = [
        (doc_id, texts[doc_id], *["clash"] * len(COLLIDING_COLUMN_NAMES))
        for doc_id, size in sizes
        if size
    ]
    assert rows(mixed_df, "doc_id", "text", *COLLIDING_COLUMN_NAMES) == expected


def test_empty_corpus_yields_empty_plan(spark):
    assert queries.weighted_plan(make_documents_df(spark, {})).collect() == []

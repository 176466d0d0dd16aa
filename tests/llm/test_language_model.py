"""Test HMM forward-backward against path enumeration, and scores against reference counts."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ratemill.llm import language_model, queries
from ratemill.llm.hidden_markov import HiddenMarkovModel
from ratemill.llm.language_model import score_texts, train_language_model
from ratemill.llm.ragged import lengths_to_offsets
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_texts,
    make_dirty_documents_df,
    split_words,
)


def tokenize(text: str | None) -> list[bytes]:
    return [*split_words(text), b""]


def expected_unigram_scores(texts: dict, training_texts: list) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                pytest.approx(base_score),
            )
        )
    return scores


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(1)
    hmm = HiddenMarkovModel(
        *(rng.dirichlet(np.ones(n), m) for n, m in ((3, None), (3, 3), (4, 3)))
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 0, 1, 2]]
    likelihoods, counts = [], np.zeros((3, 1 + 3 + 4))
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = hmm.start[paths[:, 0]] * hmm.emission[paths, symbols].prod(axis=1)
        path_probs *= hmm.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            counts[path[0], 0] += posterior
            np.add.at(counts, (path[:-1], 1 + path[1:]), posterior)
            np.add.at(counts, (path, 4 + np.array(symbols)), posterior)

    ragged = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    assert hmm.log10_likelihoods(*ragged) == pytest.approx(likelihoods)
    assert hmm.expected_counts(*ragged) == pytest.approx(counts)


def test_scores_edge_cases_when_most_words_are_not_broadcast(spark):
    model = train_language_model(
        make_dirty_documents_df(spark, EDGE_CASE_TEXTS),
        states=3,
        passes=2,
        own_symbols=10,
        common_words=50,
    )
    texts = EDGE_CASE_TEXTS | {50: "never seen, never seen " + generate_text(5, 20)}
    actual = rows(score_texts(make_dirty_documents_df(spark, texts), model))
    assert [row[:4] for row in actual] == expected_unigram_scores(
        texts, EDGE_CASE_TEXTS.values()
    )

    counts = Counter(
        token for text in EDGE_CASE_TEXTS.values() for token in tokenize(text)
    )
    words = sorted(
        {*counts, *tokenize(texts[50])}, key=lambda word: (-counts[word], word)
    )
    symbols = dict(zip(words, language_model._assign_word_classes(pa.array(words))))
    symbols |= {
        word: language_model._NUM_WORD_CLASSES + rank
        for rank, word in enumerate(words[:10])
    }
    symbol_totals = Counter(range(language_model._NUM_WORD_CLASSES))
    for word, count in counts.items():
        symbol_totals[symbols[word]] += count + 1
    for doc_id, *_, score in actual:
        expected, state_probs = 0, model.chain.start
        for token in tokenize(texts[doc_id]):
            word_prob = (counts[token] + 1) / symbol_totals[symbols[token]]
            joint = state_probs * model.chain.emission[:, symbols[token]] * word_prob
            expected += math.log10(joint.sum())
            state_probs = joint / joint.sum() @ model.chain.transition
        assert score == pytest.approx(expected), doc_id


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(make_documents_df(spark, {}), passes=1)
    ((_, n_tokens, n_known, base_score, score),) = rows(
        score_texts(make_documents_df(spark, {1: "a b"}), model)
    )
    assert (n_tokens, n_known, base_score) == (3, 0, 0) and -20 < score < 0
    assert score_texts(make_documents_df(spark, {}), model).collect() == []


def test_hmm_outperforms_unigram_model_on_held_out_texts(spark, sample_data):
    texts = load_sample_texts(sample_data)
    training_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores_df = queries.language_model_scores(spark, sample_data)
    unigram_scores = rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score")
    assert unigram_scores == expected_unigram_scores(texts, training_texts)

    held_out = scores_df.where("held_out").toPandas()
    assert len(held_out) == len(texts) - len(training_texts)
    assert set(held_out.train_tokens) == {
        sum(len(tokenize(text)) for text in training_texts)
    }
    assert (held_out.score - held_out.base_score).sum() > 0.2 * held_out.n_tokens.sum()

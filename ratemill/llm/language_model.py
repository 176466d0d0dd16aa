"""Distributed training and scoring for a hidden Markov language model.

A text is tokenized into words (ASCII-lowercased) followed by an end token. Every distinct token is
counted in a table that grows with the corpus. States emit symbols: each frequent word has a
dedicated symbol, and all other words are mapped to a class by suffix. A word's probability within
its class is (count + 1) / (the class total of count + 1, plus 1), which reserves probability mass
for one unknown word. A text's probability is that of its symbol sequence multiplied by these
within-class probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, lit, log10

from ratemill.llm.corpus import map_slices, deduplicate_by_key, select_texts
from ratemill.llm.hidden_markov import HiddenMarkovModel, init_hmm, reestimate
from ratemill.llm.ragged import (
    as_binary,
    as_lists,
    tokenize_lowercase,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    iter_slices,
    unpack,
)
from ratemill.operators.skew import repartition_small_input
from ratemill.sources.scratch import Scratch, materialize

# Word classes take the lowest symbol ids. Class 0 is reserved for the end token (the empty string).
_NUM_WORD_CLASSES = 1021
_TEXT_SLICE_BYTES = 4 << 20
_SYMBOL_DTYPE = "<u2"
_SEGMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Per-word training `counts`, with the total number of `tokens` and of `distinct` words.

    `common` is a size-bounded broadcast of the most frequent words with their `count` and `symbol`.
    `masses` holds each symbol's normalizer: the sum of count + 1 over its words, plus 1 for a class.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    common: Broadcast
    masses: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the hidden Markov model (`chain`) over its symbols."""

    vocabulary: Vocabulary
    chain: HiddenMarkovModel


def train_language_model(
    docs: DataFrame,
    *,
    states: int = 12,
    passes: int = 6,
    own_symbols: int = 1 << 14,
    common_words: int = 1 << 18,
    segment_length: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Build a vocabulary from `docs`, then run `passes` Baum-Welch iterations over all tokens.

    Up to `own_symbols` words get a dedicated symbol. `common_words` only limits the broadcast size;
    rarer words are looked up with a join. To bound task memory, the forward-backward pass splits
    each text into segments of `segment_length` tokens.

    A null or empty text consists of just the end token, and empty input yields a uniform model.
    Words with equal counts are either all common or all rare, and are ranked in byte order. Null
    and duplicate ids are handled by `deduplicate_by_key`.
    """
    if _NUM_WORD_CLASSES + own_symbols > 1 << 16 or own_symbols > common_words:
        raise ValueError("own_symbols must be at most common_words, and fit in 16 bits")
    texts = deduplicate_by_key(select_texts(docs))
    vocabulary = _build_vocabulary(texts, own_symbols, common_words)
    background = vocabulary.masses / vocabulary.masses.sum()
    hmm = init_hmm(background, states, seed)
    with Scratch(docs.sparkSession) as scratch:
        encode = partial(_encode_symbols, vocabulary.common)
        sequences = scratch.hold(
            map_slices(texts, encode, "symbols binary", limit=_TEXT_SLICE_BYTES)
        )
        for _ in range(passes):
            hmm = reestimate(
                _aggregate_expected_counts(sequences, hmm, segment_length), background
            )
    return LanguageModel(vocabulary, hmm)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known` and two full-text log10 probabilities for each document.

    `score` comes from the model, using a single forward pass regardless of text length.
    `base_score` comes from a unigram baseline with add-one smoothing on the same counts. A null or
    empty text consists of just the end token. Null and duplicate ids are handled by
    `deduplicate_by_key`; other columns are ignored.
    """
    vocabulary = model.vocabulary
    spark = docs.sparkSession
    hmm_broadcast = spark.sparkContext.broadcast(tuple(model.chain))
    with Scratch(spark) as scratch:
        partial_scores = scratch.hold(
            map_slices(
                deduplicate_by_key(select_texts(docs)),
                partial(
                    _score_slice, vocabulary.common, vocabulary.masses, hmm_broadcast
                ),
                "doc_id long, n_tokens long, n_known long, log_counts double, score double, "
                "rare array<struct<word: binary, times: int>>",
                limit=_TEXT_SLICE_BYTES,
            )
        )
        rare_corrections = (
            partial_scores.select("doc_id", inline("rare"))
            .join(vocabulary.counts, "word")
            .selectExpr("doc_id", "times", "times * log10(count + 1) AS gain")
            .selectExpr("doc_id", "0L", "bigint(times)", "gain", "gain")
        )
        sum_cols = ["n_tokens", "n_known", "log_counts", "score"]
        by_doc = (
            partial_scores.select("doc_id", *sum_cols)
            .union(rare_corrections)
            .groupBy("doc_id")
        )
        log_unigram_mass = log10(lit(vocabulary.tokens + vocabulary.distinct + 1))
        scores = by_doc.agg(*(F.sum(name).alias(name) for name in sum_cols)).select(
            "doc_id",
            "n_tokens",
            "n_known",
            (col("log_counts") - col("n_tokens") * log_unigram_mass).alias(
                "base_score"
            ),
            "score",
        )
        return materialize(scores, "scores")


def _build_vocabulary(
    texts: DataFrame, own_symbols: int, common_words: int
) -> Vocabulary:
    partial_counts = map_slices(
        texts,
        _count_slice_tokens,
        "word binary, class int, count long",
        limit=_TEXT_SLICE_BYTES,
    )
    counts = materialize(
        partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    common = counts.filter(
        col("count") > _find_count_threshold(counts, common_words)
    ).toArrow()
    common = common.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()
    class_stats = counts.groupBy("class").agg(F.sum("count"), count("*")).toArrow()
    class_ids, token_counts, distinct_counts = (
        column.to_numpy() for column in class_stats.columns
    )

    symbols = common["class"].to_numpy().copy()
    word_masses = common["count"].to_numpy()[:own_symbols] + 1
    class_masses = 1 + np.bincount(
        class_ids, token_counts + distinct_counts, _NUM_WORD_CLASSES
    )
    class_masses -= np.bincount(symbols[:own_symbols], word_masses, _NUM_WORD_CLASSES)
    symbols[:own_symbols] = _NUM_WORD_CLASSES + np.arange(len(word_masses))
    common = common.drop_columns("class").append_column("symbol", pa.array(symbols))
    return Vocabulary(
        counts.drop("class"),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        texts.sparkSession.sparkContext.broadcast(common),
        np.append(class_masses, word_masses),
    )


def _find_count_threshold(counts: DataFrame, max_words: int) -> int:
    """Return the smallest count exceeded by at most `max_words` words.

    N tokens have fewer than sqrt(2N) distinct counts, so the histogram is small. A top-k query on
    the words would instead send `max_words` rows from every task to a single task.
    """
    histogram = counts.groupBy("count").agg(count("*").alias("words"))
    top_counts = histogram.orderBy(desc("count")).limit(max_words + 1).toArrow()
    excluded_counts = top_counts["count"].filter(
        np.cumsum(top_counts["words"].to_numpy()) > max_words
    )
    return excluded_counts[0].as_py() if len(excluded_counts) else 0


def _aggregate_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel, segment_length: int
) -> np.ndarray:
    """Sum expected counts within each partition, then merge them by matrix column in a shuffle."""
    num_states, num_symbols = hmm.emission.shape
    state_cols = [f"state_{state}" for state in range(num_states)]
    float32_params = [param.astype(np.float32) for param in hmm]
    hmm_broadcast = sequences.sparkSession.sparkContext.broadcast(float32_params)
    schema = ", ".join(["event long", *(f"{name} double" for name in state_cols)])
    totals = (
        repartition_small_input(sequences)
        .mapInArrow(
            partial(
                _compute_partition_counts, hmm_broadcast, segment_length, state_cols
            ),
            schema,
        )
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    hmm_broadcast.unpersist()
    counts = np.zeros((num_states, 1 + num_states + num_symbols))
    counts[:, totals["event"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return counts


def _compute_partition_counts(
    hmm_broadcast: Broadcast,
    segment_length: int,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hmm = HiddenMarkovModel(*hmm_broadcast.value)
    counts = np.zeros((len(names), 1 + len(names) + hmm.emission.shape[1]))
    for batch in batches:
        for row_slice in iter_slices(batch["symbols"], _TEXT_SLICE_BYTES):
            symbols, offsets = unpack(batch["symbols"][row_slice], _SYMBOL_DTYPE)
            segment_counts = -(-np.diff(offsets) // segment_length)
            relative_starts = (
                concat_ranges(np.zeros_like(segment_counts), segment_counts)
                * segment_length
            )
            segment_offsets = np.append(
                np.repeat(offsets[:-1], segment_counts) + relative_starts, offsets[-1]
            )
            for start in range(0, len(segment_offsets) - 1, _SEGMENTS_PER_BATCH):
                counts += hmm.expected_counts(
                    symbols, segment_offsets[start:][: _SEGMENTS_PER_BATCH + 1]
                )
    events = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([events, *counts[:, events]], names=["event", *names])


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with `tokenize_lowercase` and append the end token to each text."""
    words, token_ids, offsets = tokenize_lowercase(texts)
    token_ids = np.insert(token_ids, offsets[1:], len(words)).astype(np.intp)
    return (
        pa.concat_arrays([words, pa.array([b""])]),
        token_ids,
        offsets + np.arange(len(offsets)),
    )


def _assign_word_classes(words: pa.Array) -> np.ndarray:
    """Assign each word to a class by hashing its last two bytes."""
    data, offsets = unpack(words)
    padded = np.append([0, 0], data)
    lengths = np.diff(offsets)
    suffix = 256 * padded[offsets[1:]] * (lengths > 1) + padded[offsets[1:] + 1]
    return np.where(
        lengths > 0, 1 + suffix * 31 % 65521 % (_NUM_WORD_CLASSES - 1), 0
    ).astype(np.int32)


def _look_up_words(words: pa.Array, common: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol and count. The count is 0 for words not in `common`."""
    matches = common.select(["symbol", "count"]).take(
        pc.index_in(words, common["word"])
    )
    symbols = pc.coalesce(matches["symbol"], pa.array(_assign_word_classes(words)))
    return (
        symbols.to_numpy().astype(_SYMBOL_DTYPE),
        matches["count"].fill_null(0).to_numpy(),
    )


def _count_slice_tokens(texts: pa.RecordBatch) -> dict:
    words, token_ids, _ = _tokenize(texts["text"])
    return {
        "word": words,
        "class": _assign_word_classes(words),
        "count": np.bincount(token_ids),
    }


def _encode_symbols(common_broadcast: Broadcast, texts: pa.RecordBatch) -> dict:
    words, token_ids, offsets = _tokenize(texts["text"])
    symbols, _ = _look_up_words(words, common_broadcast.value)
    return {"symbols": as_binary(symbols[token_ids], offsets)}


def _score_slice(
    common_broadcast: Broadcast,
    masses: np.ndarray,
    hmm_broadcast: Broadcast,
    texts: pa.RecordBatch,
) -> dict:
    """Score texts, treating words missing from the broadcast as unknown and listing them in `rare`."""
    words, token_ids, offsets = _tokenize(texts["text"])
    symbols, counts = _look_up_words(words, common_broadcast.value)
    log_counts = np.log10(counts + 1)
    word_log_probs = log_counts - np.log10(masses[symbols])
    sequence_log_probs = HiddenMarkovModel(*hmm_broadcast.value).log10_likelihoods(
        symbols[token_ids], offsets
    )

    (rare_positions,) = np.nonzero((counts == 0)[token_ids])
    pairs, pair_counts = np.unique(
        offsets_to_row_indices(offsets)[rare_positions] << 32
        | token_ids[rare_positions],
        return_counts=True,
    )
    rare_words = pa.StructArray.from_arrays(
        [words.take(pairs & 0xFFFFFFFF), pair_counts.astype(np.int32)],
        ["word", "times"],
    )
    return {
        "doc_id": texts["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - np.searchsorted(rare_positions, offsets)),
        "log_counts": np.add.reduceat(log_counts[token_ids], offsets[:-1]),
        "score": sequence_log_probs
        + np.add.reduceat(word_log_probs[token_ids], offsets[:-1]),
        "rare": as_lists(
            rare_words,
            lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))),
        ),
    }

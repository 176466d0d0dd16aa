"""Test sequence packing: valid layouts, exact round trips, and genetic search versus best fit."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratemill.llm import packing, queries
from ratemill.llm.bin_packing import Island
from ratemill.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_colliding_columns,
    make_documents_df,
    load_sample_texts,
)


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity; return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    return len(next_offsets)


def expected_pieces(entries, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    pieces = []
    for doc_id, text in entries:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def make_triplet_lengths(num_bins: int) -> list[int]:
    """Return lengths that exactly fill `num_bins` bins of size 1000, three per bin.

    Best fit does not find this optimal packing.
    """
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, 260, num_bins)
    return np.concatenate([first, second, 1000 - first - second]).tolist()


def test_crossover_preserves_all_pieces_and_inherits_whole_bins_from_donor():
    lengths = np.array(make_triplet_lengths(40))
    island = Island(lengths, 1000, np.random.default_rng(0))
    (receiver,), optimal_donor = island.founders(1), np.tile(np.arange(40), 3)
    for _ in range(50):
        child = island.crossover(receiver, optimal_donor)
        loads = np.bincount(child, lengths)
        assert 0 < loads.min() and loads.max() <= 1000
        assert (np.ptp(child.reshape(3, 40), axis=0) == 0).any()


def test_genetic_algorithm_outperforms_best_fit_and_is_deterministic(spark):
    lengths = make_triplet_lengths(60)
    pieces_df = spark.createDataFrame(
        [(length,) for length in lengths], "length int"
    ).coalesce(1)
    best_fit_config = packing.EvolutionConfig(
        islands=1, population=1, epochs=1, children=0
    )
    best_fit_df = packing.pack_pieces(pieces_df, 1000, best_fit_config)
    evolved_df = packing.pack_pieces(pieces_df, 1000)
    assert validate_and_count_sequences(
        evolved_df, 1000
    ) < validate_and_count_sequences(best_fit_df, 1000)
    assert rows(packing.pack_pieces(pieces_df, 1000)) == rows(evolved_df)


def test_edge_cases_round_trip_across_multiple_pools(spark):
    entries = [*EDGE_CASE_TEXTS.items(), *[(2, "one")] * 300, (None, "no name")]
    encoder = TextEncoder(spark, resolve_tokenizer_path(queries.TOKENIZER), end_id=0)
    pieces_df = packing.split_into_pieces(
        add_colliding_columns(make_documents_df(spark, entries)), encoder, 64
    )
    colliding_df = pieces_df.selectExpr(
        "*", "'clash' pool", "'clash' key", "'clash' row", "'old' offset"
    )
    packed_df = packing.pack_pieces(
        colliding_df, 64, packing.EvolutionConfig(pool_pieces=400)
    )
    assert rows(packed_df.select("pool", "key", "row").distinct()) == [("clash",) * 3]

    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    recovered = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sorted(recovered, key=repr) == sorted(expected_pieces(entries, 64), key=repr)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(spark.createDataFrame([(length,)], "length int"), 10)


def test_empty_corpus_yields_no_sequences(spark):
    assert (
        packing.pack_pieces(
            queries.checksummed_pieces(make_documents_df(spark, {})), 2048
        ).collect()
        == []
    )


def test_sample_sequence_count_is_close_to_lower_bound(spark, sample_data):
    packed_df = queries.packed_pieces(spark, sample_data)
    pieces = expected_pieces(sorted(load_sample_texts(sample_data).items()), 2048)
    assert rows(packed_df, *packed_df.columns[:5]) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.005 * sum(piece[3] for piece in pieces) / 2048
    )

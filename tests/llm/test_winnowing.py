"""Test winnowing against a brute-force implementation and check its match guarantee."""

import hashlib

import pytest

from ratemill.llm import queries, winnowing
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_colliding_columns,
    write_data_dir,
    make_documents_df,
    generate_text,
    make_dirty_documents_df,
)


def brute_force_fingerprints(
    text: str | None, gram: int, window: int
) -> list[tuple[int, int]]:
    data = (text or "").encode()
    gram, window = min(gram, len(data)), min(window, len(data))
    powers = [pow(winnowing._HASH_BASE, i + 1, 2**64) for i in range(gram)]
    keys = [
        (
            sum((byte + 1) * p for byte, p in zip(data[start : start + gram], powers))
            % 2**64
            >> 16,
            -start,
        )
        for start in range(len(data) - gram + 1)
    ]
    window_minima = {
        min(keys[start : start + window - gram + 1])
        for start in range(len(data) - window + 1)
    }
    return (
        sorted(
            (-neg_position, hash_value) for hash_value, neg_position in window_minima
        )
        if data
        else []
    )


@pytest.mark.parametrize(("gram", "window"), [(16, 64), (1, 1), (3, 10)])
def test_selects_rightmost_minimum_hash_per_window(spark, gram, window):
    documents = [*EDGE_CASE_TEXTS.items(), (2, "one"), (None, "no name")]
    result_df = winnowing.fingerprint_documents(
        add_colliding_columns(make_documents_df(spark, documents)), gram, window
    )
    fingerprints = result_df.collect()
    assert len(fingerprints) == len(documents)
    for row in fingerprints:
        expected = brute_force_fingerprints(dict(documents)[row.doc_id], gram, window)
        assert list(zip(row.positions, row.hashes)) == expected, row.doc_id


def test_detects_window_length_shared_passage_at_correct_offset(spark):
    passages = [
        generate_text(seed, 40).encode("ascii", "ignore")[:64].decode()
        for seed in range(50)
    ]
    texts = [
        text
        for passage in passages
        for text in (passage, f"{'x' * 37}{passage}{generate_text(99, 20)}")
    ]
    fingerprints = rows(
        winnowing.fingerprint_documents(
            make_documents_df(spark, list(enumerate(texts)))
        )
    )
    for (_, [hash_value], [position], _), (_, hashes, positions, _) in zip(
        fingerprints[::2], fingerprints[1::2]
    ):
        assert (hash_value, position + 37) in zip(hashes, positions)


def test_jaccard_similarity_to_edited_text_and_neighbouring_document(spark, tmp_path):
    texts = (
        EDGE_CASE_TEXTS
        | {8: generate_text(2, 500)}
        | {n: generate_text(n, 90) for n in range(100, 400, 7)}
    )
    result_df = queries.fingerprint_likeness(
        spark, write_data_dir(tmp_path, make_dirty_documents_df(spark, texts))
    )

    def jaccard_similarity(*text_pair: str) -> float:
        left, right = (
            {hash_value for _, hash_value in brute_force_fingerprints(text, 16, 64)}
            for text in text_pair
        )
        return len(left & right) / len(left | right) if left | right else 1

    doc_ids, fingerprint_by_text = sorted(texts), {}
    for i, row in enumerate(sorted(result_df.collect())):
        text, neighbour_text = texts[doc_ids[i]] or "", texts[doc_ids[i - 1]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + neighbour_text[:half]
        assert row[:3] == (
            doc_ids[i],
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
        assert row[5:] == (
            jaccard_similarity(text, edited),
            jaccard_similarity(text, neighbour_text),
        )
        assert fingerprint_by_text.setdefault(text, row.fingerprint) == row.fingerprint
    assert i == len(doc_ids) - 1 and len(set(fingerprint_by_text.values())) == len(
        fingerprint_by_text
    )


@pytest.mark.parametrize("texts", [{}, {5: "alone"}])
def test_single_document_is_compared_with_itself(spark, tmp_path, texts):
    result_df = queries.fingerprint_likeness(
        spark, write_data_dir(tmp_path, make_documents_df(spark, texts))
    )
    assert rows(result_df, "doc_id", "near_next") == [(doc_id, 1) for doc_id in texts]

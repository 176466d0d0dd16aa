"""Test suffix arrays against naive sorting, and repeated spans against a sliding-window scan."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratemill.llm import queries, repeats
from ratemill.llm.suffix_array import permuted_lcp, suffix_array
from ratemill.sources.scratch import Scratch
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    make_documents_df,
    generate_text,
    load_sample_texts,
    make_dirty_documents_df,
)


def brute_force_repeated_spans(
    texts: dict, length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                covered[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", covered)]
    return spans


def remaining_segments(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def expected_report(texts: dict) -> list[tuple]:
    report = []
    for doc_id, spans in brute_force_repeated_spans(texts, 100).items():
        size = len((texts[doc_id] or "").encode())
        remaining = b"".join(remaining_segments(texts[doc_id], spans))
        digest = hashlib.sha256(remaining).hexdigest()
        report.append((doc_id, size, size - len(remaining), len(spans), digest))
    return report


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"ab", b"aab", b"\xff", b"a" * 20]), max_size=60
    )
)
def test_suffix_array_and_lcp_match_brute_force(parts):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    order = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(text).tolist() == order
    pairs = zip([len(data), *order], order)
    expected_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]])) for left, right in pairs
    ]
    assert permuted_lcp(text, suffix_array(text))[order].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_on_fibonacci_string():
    previous, data = b"a", b"ab"
    while len(data) < 150_000:
        previous, data = data, data + previous
    order = suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert sorted(order) == list(range(len(data)))
    assert all(
        data[left:] < data[right:] for left, right in zip(order[::20], order[1::20])
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(1, 4000), (12, 800), (30, 1 << 20)]
)
def test_overlapping_repeats_match_brute_force_across_shard_sizes(
    spark, as_if_large, length, shard_bytes
):
    rng = random.Random(length)
    phrases = ["a", "b", "é", "ab" * 9, *(generate_text(seed, 6) for seed in range(8))]
    texts = {
        n: "".join(rng.choices(phrases, k=n % 25)) for n in rng.sample(range(999), 120)
    }
    spans_df = repeats.find_repeated_spans(
        make_documents_df(spark, texts), length, shard_bytes=shard_bytes
    )
    assert dict(rows(spans_df)) == {
        doc_id: spans
        for doc_id, spans in brute_force_repeated_spans(texts, length).items()
        if spans
    }


def test_skewed_anchor_with_distinct_contexts_is_spread_across_shards(spark):
    segments_df = spark.range(3000).selectExpr(
        "7L anchor",
        "binary(concat(id, ' the same phrase ', id)) bytes",
        "id doc_id",
        "0 start",
    )
    with Scratch(spark) as scratch:
        shards = repeats._assign_shards(segments_df, 20, 10_000, scratch).groupBy(
            "shard"
        )
        assert (
            max(row[1] for row in shards.agg(F.sum(F.length("bytes"))).collect())
            < 15_000
        )


def test_report_handles_edge_cases_and_length_boundary(spark, tmp_path):
    passage = generate_text(7, 60).encode("ascii", "ignore")[:100].decode()
    boundary_cases = [
        passage[:50],
        passage[50:],
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
    ]
    texts = EDGE_CASE_TEXTS | dict(enumerate(boundary_cases, 20))
    report = rows(
        queries.repeated_passages(
            spark, write_data_dir(tmp_path, make_dirty_documents_df(spark, texts))
        )
    )
    assert report == expected_report(texts)
    assert [row[2] for row in report if 20 <= row[0] < 30] == [0, 0, 0, 0, 100]


def test_removal_leaves_no_partial_utf8_characters(spark):
    # Each tuple holds a character, one with the same trailing UTF-8 bytes, and one with the same leading bytes.
    characters = [("é", "ĩ", "è"), ("漢", "眢", "漣"), ("😀", "🐀", "😁")]
    texts = {-1: None, 0: "untouched"}
    for number, (char, same_suffix, same_prefix) in enumerate(characters, 1):
        passage = f"{number}-passage-{number}"
        texts[number] = f"{char}{passage}{char}"
        texts[10 + number] = f"ß{same_suffix}{passage}{same_prefix}ß"
        texts[20 + number] = passage
    docs = make_dirty_documents_df(spark, texts)
    cleaned_df = repeats.remove_repeats(docs, length=10)
    assert cleaned_df.columns == docs.columns
    expected = (
        texts | dict.fromkeys([11, 12, 13], "ßß") | dict.fromkeys([21, 22, 23], "")
    )
    assert dict(rows(cleaned_df, "doc_id", "text")) == expected
    assert cleaned_df.filter("n_chars != length(text) OR spans != 'clash'").isEmpty()


def test_empty_corpus_yields_empty_result(spark):
    assert repeats.remove_repeats(make_documents_df(spark, {})).collect() == []


def test_sample_report_matches_brute_force(spark, sample_data):
    actual = rows(queries.repeated_passages(spark, sample_data))
    assert actual == expected_report(load_sample_texts(sample_data))

"""Test the encoder against the `tokenizers` library, and plane files with exact round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ratemill.llm import queries, token_store
from ratemill.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from ratemill.llm.token_store import read_token_store, write_token_store
from ratemill.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_sample_texts,
    make_dirty_documents_df,
)

TEXT_FRAGMENTS = [
    *"  \n\t.,'aZ7é漢😀\xa0 　\x85\x1f",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "—",
]


def expected_token_store(texts: dict, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    start = 0
    records = []
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        records.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return records


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_encoder_matches_tokenizers_library(spark, name, specials_as_text):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    encoder = TextEncoder(spark, resolve_tokenizer_path(name), 2, specials_as_text)
    for size in (1, 3000, 3000):
        texts = [
            None,
            *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 12)) for n in range(size)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
            expected = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert actual.tolist() == [*expected, 2], text


def test_worker_word_cache_persists_across_tasks(spark):
    encoder = TextEncoder(spark, resolve_tokenizer_path(queries.TOKENIZER), end_id=2)

    def encode_and_report_cache_size(batches):
        for batch in batches:
            encoder.encode(batch["id"].cast(pa.string()))
            yield pa.record_batch(
                {"words": [len(encoder._shared.value["encode"]._known)]}
            )

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    cache_sizes_df = spark.range(0, num_tasks, 1, num_tasks).mapInArrow(
        encode_and_report_cache_size, "words long"
    )
    assert max(rows(cache_sizes_df)) > (1,)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_store_round_trips_in_doc_id_order(spark, tmp_path, plane_bits):
    store_dir = str(tmp_path / "a store%20")
    encoder = TextEncoder(
        spark, resolve_tokenizer_path(queries.TOKENIZER), end_id=70_000
    )
    docs = make_dirty_documents_df(spark, EDGE_CASE_TEXTS)
    manifest = write_token_store(
        docs, store_dir, encoder, plane_bits=plane_bits, block_ids=1001
    )
    expected = expected_token_store(EDGE_CASE_TEXTS, 70_000)
    assert rows(read_token_store(spark, store_dir)) == expected
    assert manifest.groupBy().sum("n_bytes").first()[0] < 2.5 * sum(
        row[2] for row in expected
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, store_dir, encoder)


def test_writer_rolls_over_to_new_shard_when_full(spark, tmp_path):
    encoder = TextEncoder(spark, resolve_tokenizer_path(queries.TOKENIZER), end_id=2)
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": ["a b c"]}) for doc_id in range(5)
    ]
    layout = PlaneLayout(block_ids=3, planes=2, plane_bits=8)
    shards = token_store._write_shards(f"file:{tmp_path}", encoder, layout, 8, batches)
    manifest = pa.Table.from_batches(shards)
    assert manifest["first_doc_id"].to_pylist() == [0, 2, 4]
    assert manifest["n_tokens"].to_pylist() == [8, 8, 4]


def test_empty_store_round_trips(spark, tmp_path):
    encoder = TextEncoder(spark, resolve_tokenizer_path(queries.TOKENIZER), end_id=2)
    assert write_token_store(
        make_documents_df(spark, {}), str(tmp_path), encoder
    ).isEmpty()
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_range_read_skips_unrelated_chunks():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, PlaneLayout(block_ids=100, planes=4, plane_bits=8))
    writer.append([7], ids[:450], np.array([0, 450]))
    writer.append([8, 9], ids[450:], np.array([0, 50, 550]))
    writer.finish()
    content = bytearray(stream.getvalue().to_pybytes())
    content[20] ^= 0xFF

    reader = PlaneReader(pa.BufferReader(content))
    assert reader.doc_offsets.tolist() == [0, 450, 500, 1000]
    for start, stop in ((100, 1000), (199, 201), (300, 300), (1000, 1000)):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(99, 101)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))


def test_sample_checksums_match_reference(spark, sample_data):
    records = expected_token_store(load_sample_texts(sample_data), 2)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in records]
    assert rows(queries.token_planes(spark, sample_data)) == expected

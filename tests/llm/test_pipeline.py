"""Test the pipeline end to end, validating each stage's output against its input."""

import pytest
from pyspark.sql.functions import lit, unhex

import corpus_pipeline
from ratemill.llm import queries
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    make_documents_df,
    make_dirty_documents_df,
    split_words,
)
from tests.llm.test_packing import expected_pieces, validate_and_count_sequences
from tests.llm.test_repeats import brute_force_repeated_spans, remaining_segments


def test_each_stage_processes_output_of_previous_stage(spark, sample_data, tmp_path):
    tables = [queries.read_table(spark, sample_data, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], sample_data).write.parquet(f"{tmp_path}/{name}")
        tables.append(spark.read.parquet(f"{tmp_path}/{name}"))
    *corpora, packed_df = tables
    assert all(corpus.dtypes == tables[0].dtypes for corpus in corpora)
    raw, filtered, deduplicated, cleaned, mixed = (
        rows(corpus, "doc_id", "text") for corpus in corpora
    )

    labels = rows(queries.read_table(spark, sample_data, "labels"), "doc_id", "quality")
    assert sum(
        (doc_id in dict(filtered)) == label for doc_id, label in labels
    ) > 0.97 * len(labels)
    assert set(deduplicated) < set(filtered) < set(raw)
    assert len({text for _, text in deduplicated}) == len(deduplicated)

    spans = brute_force_repeated_spans(dict(deduplicated), 100)
    assert any(spans.values()) and cleaned == [
        (
            doc_id,
            "".join(
                segment.decode(errors="ignore")
                for segment in remaining_segments(text, spans[doc_id])
            ),
        )
        for doc_id, text in deduplicated
    ]
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in records)
        for records in (cleaned, mixed)
    )
    assert abs(words_before - words_after) <= 10 and len(dict(mixed)) < min(
        len(mixed), len(cleaned)
    )
    pieces = sorted(expected_pieces(mixed, 2048))
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids") == pieces
    assert validate_and_count_sequences(packed_df, 2048) < len(mixed)


@pytest.mark.parametrize("empty", [False, True])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, empty):
    # Synthetic bytes that are not valid UTF-8.
    malformed_df = make_dirty_documents_df(spark, {77: "x"}).withColumn(
        "text", unhex(lit("61FF20C3")).cast("string")
    )
    docs = (
        make_documents_df(spark, {})
        if empty
        else make_dirty_documents_df(spark, EDGE_CASE_TEXTS).union(malformed_df)
    )
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    empty_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, docs))
    retained_ids = {doc_id for (doc_id,) in rows(packed_df, "doc_id")}
    assert retained_ids == (set() if empty else {-(2**62), 2, 4, 6, 7, 8, 9, 77, 2**62})

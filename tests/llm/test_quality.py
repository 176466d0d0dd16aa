"""Test the byte network against a naive reference, finite differences and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from ratemill.llm import byte_network, quality, queries
from ratemill.llm.byte_network import CHUNK_BYTES, ByteNetwork
from ratemill.llm.ragged import unpack
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_dirty_documents_df,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    shapes = (weight.shape for weight in byte_network.init_network(rng))
    return ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))


def reference_quality_score(network: ByteNetwork, text: str) -> float:
    data = text.encode().ljust(CHUNK_BYTES, b"\xff")
    width = byte_network._KERNEL_WIDTH
    logits = []
    for start in [
        *range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES - width + 1),
        len(data) - CHUNK_BYTES,
    ]:
        windows = (
            list(data[i : i + width])
            for i in range(start, start + CHUNK_BYTES - width + 1)
        )
        activations = [
            network.filters @ network.embedding.T[window].ravel() for window in windows
        ]
        hidden = np.tanh(
            network.hidden @ np.max(activations, axis=0) + network.hidden_bias
        )
        logits.append(network.output @ hidden + network.output_bias)
    return 1 / (1 + np.exp(-np.mean(logits)))


def test_probability_aggregates_all_chunks(network):
    texts = [
        "",
        "é",
        "x" * 127,
        "y" * 128,
        "z" * 128 + "!",
        generate_text(1, 300),
        generate_text(2, 12_000),
    ]
    actual = network.probabilities(*unpack(pa.array(texts)))
    assert actual == pytest.approx(
        [reference_quality_score(network, text) for text in texts]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    chunks = rng.integers(0, 250, (6, CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1, 1, 0, 1, 0])

    def loss(weights: ByteNetwork) -> float:
        probs = weights.probabilities(chunks.ravel(), np.arange(7) * CHUNK_BYTES)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, grad in zip(network._fields, network.gradient(chunks, labels)):
        step = rng.normal(0, 1e-7, grad.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (grad * step).sum(), rel=1e-3
        ), name


def test_filters_low_quality_documents_and_scores_edge_cases(spark):
    high_quality = {n: generate_text(n, 40) for n in range(100, 140)}
    low_quality = {
        n: generate_text(n, 40).upper().replace(" ", "!! ") for n in range(200, 240)
    }
    label_rows = [
        (n, int(n in high_quality)) for n in high_quality | low_quality if n % 2
    ]
    edge_case_label_rows = [
        (None, 1),
        (101, 1),
        (102, None),
        (104, 7),
        (999, 0),
        (-3, 0),
        (8, 1),
    ]
    docs = make_dirty_documents_df(spark, high_quality | low_quality | EDGE_CASE_TEXTS)
    labels_df = spark.createDataFrame(label_rows + edge_case_label_rows, LABELS_SCHEMA)
    network = quality.train_quality_network(docs, labels_df, steps=60)

    filtered_df = quality.filter_by_quality_score(docs, network, 0.5)
    assert filtered_df.columns == docs.columns
    assert {doc_id for (doc_id,) in rows(filtered_df, "doc_id")} & set(
        high_quality | low_quality
    ) == set(high_quality)
    scores = rows(docs.select("doc_id", quality.quality_score(network, col("text"))))
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[-3] == dict(scores)[0]
    )
    retrained = quality.train_quality_network(docs.repartition(5), labels_df, steps=60)
    assert all(map(np.array_equal, network, retrained))


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, {1: "any", 2: None})
    network = quality.train_quality_network(
        docs.limit(0), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rows(docs.select(quality.quality_score(network, col("text")))) == [
        (0.5,),
        (0.5,),
    ]
    assert quality.filter_by_quality_score(docs.limit(0), network, 0.3).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    labels_df = queries.read_table(spark, sample_data, "labels")
    scores_df = queries.quality_scores(spark, sample_data)
    held_out = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85

    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == rows(scores_df)

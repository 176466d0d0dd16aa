"""Document quality scoring with a byte-level convolutional network (see `byte_network`)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from ratemill.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    compute_chunk_starts,
    extract_chunks,
    fit_network,
)
from ratemill.llm.corpus import map_slices, deduplicate_by_key, select_texts
from ratemill.llm.ragged import (
    as_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    iter_slices,
    unpack,
)
from ratemill.operators.skew import repartition_small_input


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 8000,
    sample_chunks: int = 24,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier that predicts the 0/1 `quality` label of each `doc_id` from its text.

    Training uses a bounded sample: at most `sample_documents` labelled documents, selected by a
    hash of their id, and at most `sample_chunks` evenly spaced chunks per document. With the
    defaults the sample is under 25 MB, regardless of text length.

    Labels that are null or not 0/1 are ignored, and multiple labels for one id are averaged. If no
    document is labelled, the network scores every text 0.5. Null and duplicate ids in `docs` are
    handled by `deduplicate_by_key`; other columns are ignored.
    """
    texts = deduplicate_by_key(select_texts(docs))
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("double"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(sample_documents)
    )
    sample = map_slices(
        texts.join(broadcast(sampled_labels), "doc_id"),
        partial(_sample_chunks, sample_chunks),
        "doc_id long, label double, chunks binary",
    )
    examples = sample.toArrow().sort_by("doc_id")
    data, offsets = unpack(examples["chunks"])
    chunks = data.reshape(-1, CHUNK_BYTES)
    targets = examples["label"].to_numpy()
    return fit_network(chunks, offsets // CHUNK_BYTES, targets, steps=steps, seed=seed)


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slice_scores = [
            network.probabilities(*unpack(texts[rows])) for rows in iter_slices(texts)
        ]
        return pa.array(np.concatenate(slice_scores))

    return score(text)


def filter_by_quality_score(
    docs: DataFrame, network: ByteNetwork, threshold: float
) -> DataFrame:
    """Keep rows scoring at least `threshold`, with all columns and without deduplicating ids."""
    return repartition_small_input(docs).filter(
        quality_score(network, col("text")) >= threshold
    )


def _sample_chunks(max_chunks: int, texts: pa.RecordBatch) -> dict:
    data, offsets = unpack(texts["text"])
    rows, starts = compute_chunk_starts(offsets)
    chunk_counts = np.bincount(rows)
    sample_counts = np.minimum(chunk_counts, max_chunks)
    sample_rows = offsets_to_row_indices(lengths_to_offsets(sample_counts))
    fractions = (
        concat_ranges(np.zeros_like(sample_counts), sample_counts) + 0.5
    ) / sample_counts[sample_rows]
    indices = lengths_to_offsets(chunk_counts)[sample_rows] + (
        fractions * chunk_counts[sample_rows]
    ).astype(np.int64)
    chunks = extract_chunks(data, starts[indices], offsets[sample_rows + 1])
    return {
        "doc_id": texts["doc_id"],
        "label": texts["label"],
        "chunks": as_binary(
            chunks.ravel(), lengths_to_offsets(sample_counts * CHUNK_BYTES)
        ),
    }

"""Read and write a tokenized corpus as compressed byte or bit planes of token ids.

A store is a folder of shards (see `plane_files`) and a Parquet `manifest` that lists them. Each
task attempt writes to unique file names, and only attempts that Spark commits are added to the
manifest, so a lost executor can leave an orphaned file but cannot corrupt the store.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.llm.corpus import deduplicate_by_key, select_texts
from ratemill.llm.ordering import with_exclusive_prefix_sum
from ratemill.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from ratemill.llm.ragged import as_binary, iter_slices
from ratemill.llm.tokenizing import TextEncoder
from ratemill.operators.skew import get_shuffle_partitions
from ratemill.sources.files import hadoop_path, make_folder, qualify_path
from ratemill.sources.scratch import Scratch

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_bytes long"
)
_IDS_PER_BATCH = 1 << 21


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    *,
    plane_bits: int = 8,
    block_ids: int = 1 << 17,
    shard_ids: int = 1 << 27,
) -> DataFrame:
    """Tokenize each full text, write the ids in ascending `doc_id` order and return the manifest.

    `plane_bits` is 8 for byte planes or 1 for bit planes. A shard is closed once it has about
    `shard_ids` ids, and documents never span shards. `folder` must not already contain a store.

    A null or empty text is stored as just the end id, and empty input produces an empty manifest.
    Null and duplicate ids are handled by `deduplicate_by_key`; other columns are ignored.
    """
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits must be 1 or 8")
    spark = docs.sparkSession
    file_system, manifest_path = hadoop_path(spark, f"{folder}/manifest")
    if file_system.exists(manifest_path):
        raise FileExistsError(f"{folder} already holds a token store")
    make_folder(spark, folder)
    n_planes = -(-max(encoder.greatest_id.bit_length(), 1) // plane_bits)
    layout = PlaneLayout(block_ids, n_planes, plane_bits)
    write_partition = partial(
        _write_shards, qualify_path(spark, folder), encoder, layout, shard_ids
    )

    sorted_texts = (
        deduplicate_by_key(select_texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with Scratch(spark) as scratch:
        shards = scratch.hold(
            sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        with_exclusive_prefix_sum(
            shards, scratch, value=col("n_tokens"), order=["first_doc_id"], name="start"
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, where `start` is the number of tokens in all preceding shards."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and binary `ids`."""
    shards = read_manifest(spark, folder).select("file", "start")
    return shards.repartitionByRange(
        get_shuffle_partitions(shards), "start"
    ).mapInArrow(
        partial(_read_shards, qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shards(
    folder: str,
    encoder: TextEncoder,
    layout: PlaneLayout,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    slices = (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))
    for first_slice in slices:
        file_name = f"tokens-{first_slice['doc_id'][0]}-{uuid.uuid4().hex}.planes"
        with file_system.open_output_stream(f"{path}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch_slice in chain([first_slice], slices):
                writer.append(
                    batch_slice["doc_id"].to_numpy(),
                    *encoder.encode(batch_slice["text"]),
                )
                if writer.n_tokens >= shard_ids:
                    break
            doc_ids = writer.finish()
            manifest_row = {
                "file": file_name,
                "first_doc_id": int(doc_ids[0]),
                "n_documents": len(doc_ids),
                "n_tokens": writer.n_tokens,
                "n_bytes": stream.tell(),
            }
        yield pa.RecordBatch.from_pylist([manifest_row])


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{shard['file']}") as file:
            reader = PlaneReader(file)
            _, batch_starts = np.unique(
                reader.doc_offsets[:-1] // _IDS_PER_BATCH, return_index=True
            )
            for start, stop in zip(
                batch_starts, [*batch_starts[1:], len(reader.doc_ids)]
            ):
                offsets = reader.doc_offsets[start : stop + 1]
                columns = {
                    "doc_id": reader.doc_ids[start:stop],
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": as_binary(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
                yield pa.RecordBatch.from_pydict(columns)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path for Arrow. Hadoop uses the `s3a` scheme and does not URL-encode."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))

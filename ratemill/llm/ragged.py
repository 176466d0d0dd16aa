"""Ragged array utilities. Tasks represent a column as a flat values array plus n + 1 offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels allocate a multiple of their input size, so batches are sliced to about this many bytes.
SLICE_BYTES = 2 << 20


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype="u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary or string column's values (as `dtype`) and offsets. Nulls are empty rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert n row lengths to n + 1 offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per row. Starts and stops must be sorted within a row."""
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > stops[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], stops[is_boundary[1:]]


def iter_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a binary or string column, each at most `max_bytes` or one oversized row."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split the texts on ASCII whitespace.

    Returns the dictionary of distinct words, each word's dictionary index, and the text offsets.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    part_offsets = parts.offsets.to_numpy()
    offsets = part_offsets - np.searchsorted(np.flatnonzero(~is_word), part_offsets)
    return words.dictionary.cast(pa.binary()), words.indices.to_numpy(), offsets

"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every n-gram of `gram` bytes. In each window of `guarantee` bytes,
the gram with the minimum hash (the rightmost on ties) is selected along with its position. Two
texts with a common substring of `guarantee` bytes therefore share a fingerprint, while common
substrings shorter than `gram` bytes never produce a match.
"""

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    col,
    lit,
    try_divide,
)

from ratemill.llm.corpus import select_texts
from ratemill.llm.ragged import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    unpack,
)
from ratemill.operators.skew import repartition_small_input

GRAM_SIZE = 16
GUARANTEE_THRESHOLD = 64

_HASH_BASE = 0x9E3779B97F4A7C15
# Grams are compared by the high 48 bits of their hash. The low 16 bits encode their position within
# a block of text, which is small enough to fit in the CPU cache.
_POSITION_BITS = 16
_BLOCK_SIZE = 1 << 15


class SelectedGrams(NamedTuple):
    """The grams selected from a batch of texts, in order. Positions are byte offsets in each text.

    Windows that begin in [`start`, `stop`) of text `row` select the gram at `position`.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    position: np.ndarray
    hash: np.ndarray


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM_SIZE, guarantee: int = GUARANTEE_THRESHOLD
) -> DataFrame:
    """Return `doc_id` and the `fingerprint` fields for every row.

    Rows with a null or duplicate id are processed normally and texts are never truncated. Empty
    input produces empty output, and other columns are ignored.
    """
    fingerprint_col = fingerprint(col("text"), gram, guarantee).alias("found")
    return (
        repartition_small_input(select_texts(docs))
        .select("doc_id", fingerprint_col)
        .select("doc_id", "found.*")
    )


def fingerprint(
    text: Column, gram: int = GRAM_SIZE, guarantee: int = GUARANTEE_THRESHOLD
) -> Column:
    """Return a struct of 48-bit `hashes`, their byte `positions`, and the hashes as base64 `code`.

    A text shorter than a window is treated as a single window, and one shorter than a gram as a
    single gram. A null or empty text has no hashes.
    """
    if not 0 < gram <= guarantee <= _BLOCK_SIZE // 2:
        raise ValueError(f"Winnowing needs 0 < gram <= guarantee <= {_BLOCK_SIZE // 2}")

    @arrow_udf("struct<hashes: array<long>, positions: array<int>, code: string>")
    def winnow(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(texts[chunk], gram, guarantee)
                for chunk in iter_slices(texts)
            ]
        )

    return winnow(text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def select_grams(
    data: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> SelectedGrams:
    """Winnow the texts in a ragged byte array, skipping those shorter than `window` bytes."""
    run_starts, positions, hashes = _window_minima(data, gram, window)
    eligible_rows = np.flatnonzero(np.diff(offsets) >= window)
    first_run = np.searchsorted(run_starts, offsets[eligible_rows], "right") - 1
    counts = (
        np.searchsorted(run_starts, offsets[eligible_rows + 1] - window, "right")
        - first_run
    )
    run_idx = concat_ranges(first_run, counts)
    row = np.repeat(eligible_rows, counts)
    begin = offsets[row]
    end = offsets[row + 1] - window + 1
    start = np.maximum(run_starts[run_idx], begin)
    stop = np.minimum(np.append(run_starts, len(data))[run_idx + 1], end)
    return SelectedGrams(
        row, start - begin, stop - begin, positions[run_idx] - begin, hashes[run_idx]
    )


def _window_minima(data: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, ...]:
    """Return the windows where the selected gram changes, with its position and 64-bit hash."""
    size = min(_BLOCK_SIZE, len(data))
    powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(
        size, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod() * np.uint64(_HASH_BASE)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    tie_breakers = position_mask - np.arange(size, dtype=np.uint64)
    prefix_sums = np.zeros(size + 1, np.uint64)

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for begin in range(0, len(data) - window + 1, _BLOCK_SIZE - window + 1):
        block = data[begin : begin + _BLOCK_SIZE]
        num_grams = len(block) - gram + 1
        # The rolling hash is a difference of two prefix sums, rescaled to the gram's start offset.
        np.cumsum(
            (block + np.uint64(1)) * powers[: len(block)],
            out=prefix_sums[1 : len(block) + 1],
        )
        hashes = (
            prefix_sums[gram : gram + num_grams] - prefix_sums[:num_grams]
        ) * inverses[:num_grams]
        minima = _sliding_minimum(
            hashes & ~position_mask | tie_breakers[:num_grams], window - gram + 1
        )
        run_starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        block_positions = (position_mask - (minima[run_starts] & position_mask)).astype(
            np.int64
        )
        results.append(
            (begin + run_starts, begin + block_positions, hashes[block_positions])
        )
    run_starts, positions, hashes = map(np.concatenate, zip(*results))
    is_new = np.diff(positions, prepend=-1) != 0
    return run_starts[is_new], positions[is_new], hashes[is_new]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _compute_fingerprints(texts: pa.Array, gram: int, window: int) -> pa.Array:
    data, offsets = unpack(texts)
    selected = select_grams(data, offsets, gram, window)
    results = [(selected.row, selected.position, selected.hash)]
    lengths = np.diff(offsets)
    for row in np.flatnonzero((lengths > 0) & (lengths < window)):
        text = data[offsets[row] : offsets[row + 1]]
        results.append(
            ([row], *_window_minima(text, min(gram, len(text)), len(text))[1:])
        )
    rows, positions, hashes = map(np.concatenate, zip(*results))
    order = np.argsort(rows, kind="stable")
    list_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))

    hashes = (hashes[order] >> np.uint64(_POSITION_BITS)).astype("<i8")
    packed_hashes = hashes.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
    base64_hashes = np.frombuffer(base64.b64encode(packed_hashes), np.uint64)
    fields = {
        "hashes": as_lists(hashes, list_offsets),
        "positions": as_lists(positions[order].astype(np.int32), list_offsets),
        "code": as_binary(base64_hashes, list_offsets).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

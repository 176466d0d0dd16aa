"""A file format that stores token ids as compressed bit or byte planes.

The token ids of consecutive documents are split into fixed-size blocks. Each block is transposed so
that the same bit or byte of every id is contiguous, and each such plane is compressed as one
zstandard frame. The frames of a block form a chunk. The file layout is little-endian:

    frames            chunk by chunk, least significant plane first
    chunk index       int64: start offset of each frame, then the end offset of the last
    document ids      int64
    document offsets  int64: token offset of each document in this file, then the total token count
    trailer           uint32: documents, frames, ids per block, planes, bits per plane; magic bytes
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from ratemill.llm.ragged import lengths_to_offsets
from ratemill.llm.tokenizing import ID_TYPE

_MAGIC = b"PLN1"
_TRAILER_FORMAT = "<5I4s"


@dataclass(frozen=True)
class PlaneLayout:
    """Blocks of `block_ids` token ids, each split into `planes` planes of `plane_bits` bits (1 or 8)."""

    block_ids: int
    planes: int
    plane_bits: int

    def split(self, block: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the planes of a block of token ids, least significant first."""
        for plane in range(self.planes):
            low_byte = (block >> plane * self.plane_bits).astype(np.uint8)
            yield low_byte if self.plane_bits == 8 else np.packbits(low_byte & 1)

    def join(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct `count` token ids from `planes`."""
        block = np.zeros(count, ID_TYPE)
        for plane, data in enumerate(planes):
            packed = np.frombuffer(data, np.uint8)
            values = (
                packed if self.plane_bits == 8 else np.unpackbits(packed, count=count)
            )
            block |= values.astype(ID_TYPE) << plane * self.plane_bits
        return block


class PlaneWriter:
    """Appends documents to a stream, buffering less than one block of token ids."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.n_tokens = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._frame_sizes = []
        self._doc_ids = []
        self._lengths = []

    def append(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given as concatenated token ids and per-document offsets."""
        self._doc_ids.append(np.array(doc_ids))
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_chunk()

    def finish(self) -> np.ndarray:
        """Flush the last block, write the indexes and trailer, and return all document ids."""
        if len(self._pending):
            self._write_chunk()
        doc_ids = np.concatenate(self._doc_ids)
        layout = self._layout
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for index in (lengths_to_offsets(self._frame_sizes), doc_ids, doc_offsets):
            self._stream.write(index.astype("<i8").tobytes())
        counts = len(doc_ids), len(self._frame_sizes)
        layout_fields = layout.block_ids, layout.planes, layout.plane_bits
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, *counts, *layout_fields, _MAGIC)
        )
        return doc_ids

    def _write_chunk(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block):
            self._frame_sizes.append(
                self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Random-access reader that decompresses only the chunks covering the requested token range.

    Document `doc_ids[i]` spans the tokens from `doc_offsets[i]` to `doc_offsets[i + 1]`.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer_offset = file.size() - trailer_size
        trailer = (
            file.read_at(trailer_size, trailer_offset) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete file of token planes")
        n_docs, n_frames, *layout_fields, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self.layout = PlaneLayout(*layout_fields)
        index_size = 8 * (n_frames + 1 + n_docs + n_docs + 1)
        indexes = np.frombuffer(
            file.read_at(index_size, trailer_offset - index_size), "<i8"
        )
        self._frame_offsets, self.doc_ids, self.doc_offsets = np.split(
            indexes, [n_frames + 1, n_frames + 1 + n_docs]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, relative to the start of this file."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        block_size = self.layout.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        layout = self.layout
        bounds = self._frame_offsets[block_index * layout.planes :][: layout.planes + 1]
        chunk = self._file.read_at(bounds[-1] - bounds[0], bounds[0])
        local_offsets = bounds - bounds[0]
        planes = [
            zstandard.decompress(chunk[start:stop])
            for start, stop in zip(local_offsets, local_offsets[1:])
        ]
        remaining = self.doc_offsets[-1] - block_index * layout.block_ids
        return layout.join(planes, min(layout.block_ids, remaining))

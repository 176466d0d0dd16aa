"""Shingling, MinHash signatures, and an inverted-index similarity join over a bounded document set."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from ratemill.llm.ragged import (
    tokenize_lowercase,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

_COORDINATE_BITS = 8
_SHINGLES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    `percent` percent. A shingle is an n-gram of `words` words.

    A signature has `coordinates` values, at most 256. The false negative probability is at most
    `miss` for a pair at the similarity threshold, and far lower for more similar pairs.
    """

    words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.coordinates > 1 << _COORDINATE_BITS or not self.least_matches:
            raise ValueError(f"{self.coordinates} coordinates cannot find such pairs")

    @property
    def least_matches(self) -> int:
        """The match threshold: the minimum number of coordinates on which signatures must collide."""
        size = self.coordinates
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return sum(cdf <= self.miss for cdf in accumulate(pmf))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets.

        A text shorter than `words` words yields one shingle, and a text with no words yields none.
        """
        vocab, vocab_indices, offsets = tokenize_lowercase(texts)
        vocab_words = vocab.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_words), np.uint64, len(vocab_words)
        )
        counts = np.diff(offsets)
        padding = np.where(counts > 0, np.maximum(self.words - counts, 0), 0)
        word_hashes = np.insert(
            word_hashes[vocab_indices], np.repeat(offsets[1:], padding), 0
        )

        hashes = np.zeros(max(len(word_hashes) - self.words + 1, 0), np.uint64)
        for shift in range(self.words):
            hashes += word_hashes[shift : shift + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        sizes = np.maximum(counts + padding - self.words + 1, 0)
        hashes = hashes[concat_ranges(lengths_to_offsets(counts + padding)[:-1], sizes)]
        bounds = lengths_to_offsets(sizes)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return hashes[is_first[:-1]], bounds - np.searchsorted(
            np.flatnonzero(~is_first), bounds
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of terms per non-empty set. A term packs a min-hash with its coordinate."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 64, size=self.coordinates, dtype=np.uint64) | 1
        min_hashes = np.empty((len(starts), self.coordinates), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            min_hashes[:, coordinate] = np.minimum.reduceat(permuted, starts)
        return min_hashes.view(np.int64) << _COORDINATE_BITS | np.arange(
            self.coordinates
        )

    def connect(
        self,
        labels: np.ndarray,
        signatures: np.ndarray,
        prefixes: tuple[np.ndarray, np.ndarray],
        shingles: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Relabel each document with the minimum label of its connected component.

        Documents are connected if they are near-duplicates or already share a label. Candidates
        come from merging the posting lists of a document's prefix terms. The longer lists of its
        other terms are skipped, and their collisions are counted by comparing signatures directly.
        Candidates that reach the match threshold are verified against the full shingle sets.
        """
        terms, term_offsets = prefixes
        order = np.argsort(terms, kind="stable")
        postings = offsets_to_row_indices(term_offsets)[order]
        next_posting = np.argsort(order) + 1
        remaining = np.searchsorted(terms[order], terms, "right") - next_posting
        sizes = np.diff(shingles[1])
        min_matches = self.least_matches

        labels = labels.copy()
        for doc in np.unique(offsets_to_row_indices(term_offsets)[remaining > 0]):
            doc_slice = slice(term_offsets[doc], term_offsets[doc + 1])
            (candidates,) = np.bincount(
                postings[concat_ranges(next_posting[doc_slice], remaining[doc_slice])]
            ).nonzero()
            max_overlap = np.minimum(sizes[candidates], sizes[doc])
            passes_size_filter = self._alike(
                max_overlap, sizes[candidates] + sizes[doc]
            )
            candidates = candidates[
                passes_size_filter & (labels[candidates] != labels[doc])
            ]
            collisions = (signatures[candidates] == signatures[doc]).sum(axis=1)
            candidates = candidates[collisions >= min_matches]
            if len(candidates):
                overlap = _count_shared_shingles(*shingles, doc, candidates)
                matches = candidates[
                    self._alike(overlap, sizes[candidates] + sizes[doc])
                ]
                labels_to_merge = np.append(labels[matches], labels[doc])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _alike(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, doc: int, candidates: np.ndarray
) -> np.ndarray:
    """Count the shingles `doc` shares with each candidate. Batching assumes similar set sizes."""
    doc_shingles = shingles[offsets[doc] : offsets[doc + 1]]
    batch_size = max(_SHINGLES_PER_BATCH // len(doc_shingles), 1)
    counts = []
    for start in range(0, len(candidates), batch_size):
        batch = candidates[start : start + batch_size]
        sizes = offsets[batch + 1] - offsets[batch]
        batch_shingles = shingles[concat_ranges(offsets[batch], sizes)]
        is_shared = (
            doc_shingles.take(doc_shingles.searchsorted(batch_shingles), mode="clip")
            == batch_shingles
        )
        counts.append(np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1]))
    return np.concatenate(counts)

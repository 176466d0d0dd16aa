"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from ratemill.llm.ragged import as_binary, lengths_to_offsets, concat_ranges, unpack

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 128
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts like `Tokenizer.encode(text, add_special_tokens=False)` and appends `end_id`.

    The tokenizer file is read on the driver and broadcast to the executors. Truncation and padding
    are disabled. Byte-level tokenizers never merge across words, so for those each Python worker
    caches word encodings across tasks and only calls the library on cache misses.

    Special token strings in a text are encoded as special tokens unless `specials_as_text` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer_json = Path(path).read_text("utf-8")
        self.end_id = end_id
        self._specials_as_text = specials_as_text
        self.greatest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and their offsets. Null is treated as empty."""
        # A worker keeps its copy of a broadcast for as long as its tasks use it, so an encoder
        # cached there is built once per worker and freed with the stage.
        worker_state = self._shared.value
        if "encode" not in worker_state:
            worker_state["encode"] = _build_encode_fn(
                worker_state["definition"], self._specials_as_text
            )
        ids, offsets = worker_state["encode"](_sanitize_utf8(texts))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _build_encode_fn(tokenizer_json: str, specials_as_text: bool) -> Callable:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    use_word_cache = _supports_word_splitting(tokenizer)
    return (
        _CachedWordEncoder(tokenizer)
        if use_word_cache
        else partial(_encode_each_text, tokenizer)
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)


def _encode_each_text(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [_encode_text(tokenizer, text or "") for text in texts.to_pylist()]
    return np.concatenate(ids_per_text), lengths_to_offsets(
        [len(ids) for ids in ids_per_text]
    )


class _CachedWordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self._bytes_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of_id[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack(texts)
        word_offsets = np.flatnonzero(_mark_word_starts(data, offsets))
        words = as_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._ids_of(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(id_offsets)[word_indices]
        text_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        return ids[concat_ranges(id_offsets[word_indices], token_counts)], text_offsets

    def _ids_of(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        is_miss = ~encoded.astype(bool)

        # A word starting with a space and a non-whitespace character encodes the same after any
        # other word, so such words can be concatenated and encoded in batches.
        data, offsets = unpack(distinct_words)
        lengths, starts = np.diff(offsets), offsets[:-1]
        is_cacheable = lengths <= _MAX_CACHED_WORD_LENGTH
        starts_token = (data[starts] == ord(" ")) & _is_non_whitespace(
            data.take(starts + 1, mode="clip")
        )
        is_batchable = is_cacheable & (lengths > 1) & starts_token
        if (is_miss & is_batchable).any():
            encoded[is_miss & is_batchable] = self._encode_chained(
                distinct_words.filter(is_miss & is_batchable)
            )
        for index in np.flatnonzero(is_miss & ~is_batchable):
            encoded[index] = _encode_text(
                self._tokenizer, words[index].decode()
            ).tobytes()
        self._known.update(
            zip(words[is_miss & is_cacheable], encoded[is_miss & is_cacheable])
        )
        return unpack(pa.array(encoded, pa.large_binary()), ID_TYPE)

    def _encode_chained(self, words: pa.Array) -> np.ndarray:
        """Encode words in concatenated batches, then split the ids per word by token byte length."""
        data, offsets = unpack(words)
        batches = as_binary(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))
        ).to_pylist()
        ids = np.concatenate(
            [_encode_text(self._tokenizer, batch.decode()) for batch in batches]
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._bytes_of_id[ids]), offsets
        )
        return as_binary(ids, id_offsets).to_numpy(zero_copy_only=False)


def _is_non_whitespace(lead_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 lead bytes that cannot start a whitespace character."""
    lookup_table = np.ones(256, bool)
    lookup_table[list(_WHITESPACE_LEAD_BYTES)] = False
    return lookup_table.take(lead_bytes)


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are a space followed by non-whitespace, a comma or full stop after an ASCII letter, and
    the text boundaries.
    """
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    left, right = data[:-1], data[1:]
    is_letter = (left | 0x20) - np.uint8(ord("a")) < 26

    is_word_start = is_text_boundary.copy()
    is_word_start[:-2] |= (
        (left == ord(" ")) & _is_non_whitespace(right) & ~is_text_boundary[1:-1]
    )
    is_word_start[1:-1] |= is_letter & ((right == ord(",")) | (right == ord(".")))
    return is_word_start


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at `_mark_word_starts` leaves its token ids unchanged."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", True)
        and not getattr(tokenizer.model, "end_of_word_suffix", True)
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            added_token.content.isascii()
            and not (
                added_token.lstrip or added_token.rstrip or added_token.single_word
            )
            and not set(added_token.content) & set(" ,.")
            for added_token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark allows in strings, with replacement characters."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.large_string()
        )
    return texts

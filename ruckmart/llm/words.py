"""Vectorized word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ruckmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64_mix,
)
from ruckmart.llm.batches import slice_bounds

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this many bytes are rare and are hashed individually.
_LONG_WORD = 32


def _build_text_buffer(
    texts: pa.Array, lower: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts with a space after each. Return the bytes, a whitespace mask and the text offsets."""
    raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b" ".join([*raw, b""])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    return (
        data,
        (data == _SPACE) | (data - np.uint8(0x09) < 5),
        lengths_to_offsets([len(text) + 1 for text in raw]),
    )


class Words:
    """Tokenized texts, with words indexed across the batch. Null texts have no words. `lower` lowercases A-Z only.

    `buffer` stores each word followed by one space, so identical word sequences are identical byte slices.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        data, is_whitespace, self.text_starts = _build_text_buffer(texts, lower)
        follows_word = np.zeros(len(data), bool)
        follows_word[1:] = ~is_whitespace[:-1]
        self._source_ends = np.flatnonzero(is_whitespace & follows_word)
        keep_mask = ~is_whitespace | follows_word
        packed = data[keep_mask]
        space_offsets = np.flatnonzero(is_whitespace[keep_mask])
        packed[space_offsets] = _SPACE
        self.buffer = packed.tobytes()
        self.offsets = np.concatenate([[0], space_offsets + 1])
        self.first = np.searchsorted(self._source_ends, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def source_starts(self) -> np.ndarray:
        """Return each word's starting byte offset within its source text."""
        return (
            self._source_ends
            - (np.diff(self.offsets) - 1)
            - np.repeat(self.text_starts[:-1], self.counts)
        )

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range `[start, stop)`, with one space after every word."""
        bounds = zip(self.offsets[starts].tolist(), self.offsets[stops].tolist())
        return [self.buffer[start:stop] for start, stop in bounds]

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. Within this batch, two words share an ID if and only if they are equal."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.buffer)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        u64_view = np.ndarray(
            len(self.buffer) + 1, "<u8", self.buffer + bytes(8), strides=1
        )
        hashes = splitmix64_mix(
            u64_view[starts] & _PREFIX_BYTE_MASKS[lengths.clip(max=8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            chunks = (
                u64_view[starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[(lengths[pending] - offset).clip(max=8)]
            )
            hashes[pending] = splitmix64_mix(
                hashes[pending] * _HASH_MULTIPLIER + chunks + np.uint64(offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.passages(pending, pending + 1)),
            np.uint64,
        )
        return hashes

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only those at `windows(ngram_size)` stay within a single text."""
        count = max(len(self) - ngram_size + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, ngram_size):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + count]
        return splitmix64_mix(hashes)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram that stays within a single text."""
        counts = (self.counts - ngram_size + 1).clip(min=0)
        return segment_ids(counts), concat_ranges(self.first[:-1], counts)


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for start, length in slice_bounds(texts):
        _, is_whitespace, text_starts = _build_text_buffer(
            texts.slice(start, length), lower=False
        )
        word_ends = np.flatnonzero(is_whitespace[1:] > is_whitespace[:-1])
        counts[start : start + length] = np.diff(
            np.searchsorted(word_ends, text_starts)
        )
    return pa.array(counts)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null. Several times faster than counting regex matches."""
    return F.arrow_udf(_count_words, "long")(text.cast("string"))

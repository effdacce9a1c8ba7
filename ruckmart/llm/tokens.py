"""Task-local batch tokenization with sentence boundary detection."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from ruckmart.llm.arrays import lengths_to_offsets, concat_ranges
from ruckmart.llm.words import Words

_SENTENCE_MARKS = ".!?"
_SENTENCE_END = re.compile(rf"[{_SENTENCE_MARKS}](?=[\x20\x09-\x0D])")
_CACHE_SLOTS = 1 << 22
_CACHE_TOKENS = 1 << 24
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizedText:
    """A text's token ids and the exclusive token offset at which each sentence ends."""

    ids: np.ndarray
    sentence_ends: np.ndarray


class _WordCache:
    """Fixed-size cache of token ids for recently seen words, keyed by 64-bit word hash."""

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            _CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._ids = np.zeros(_CACHE_TOKENS, id_dtype)
        self._used = 0

    def _encode_new(self, new_words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize uncached words and store their ids. Return each word's start offset and token count."""
        token_ids, lengths = [], []
        for batch in batched(
            (word.decode(errors="replace") for word in new_words), _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            word_starts = lengths_to_offsets(list(map(len, batch)))
            lengths.append(
                np.diff(
                    np.searchsorted(
                        [start for start, _ in encoding.offsets], word_starts
                    )
                )
            )
            token_ids += encoding.ids
        lengths = np.concatenate(lengths)
        start, self._used = self._used, self._used + len(token_ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = token_ids
        return start + lengths_to_offsets(lengths)[:-1], lengths

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        if self._used >= _CACHE_TOKENS:
            self._slots[:], self._used = 0, 0
        slot_idx = words.hashes.view(np.int64) & (_CACHE_SLOTS - 1)
        entries = self._slots.take(slot_idx)
        if len(misses := np.flatnonzero(entries["hash"] != words.hashes)):
            hashes, first_idx, inverse = np.unique(
                words.hashes[misses], return_index=True, return_inverse=True
            )
            starts, lengths = self._encode_new(
                words.passages(misses[first_idx], misses[first_idx] + 1)
            )
            new_entries = np.rec.fromarrays(
                [hashes, starts, lengths], self._slots.dtype
            )
            entries[misses], self._slots[slot_idx[misses[first_idx]]] = (
                new_entries[inverse],
                new_entries,
            )
        return (
            self._ids.take(concat_ranges(entries["start"], entries["length"])),
            entries["length"],
        )


class BatchTokenizer:
    """Wrapper around a `tokenizers` tokenizer, built from its JSON definition.

    If the tokenizer ignores whitespace, a text's token ids are the concatenation of its words' ids. Most words recur,
    so in that case only uncached words are tokenized, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = self._tokenizer.get_vocab_size()
        probe = " Some  words,\n\tand 12 more. "
        text_encoding = self._tokenizer.encode(probe, add_special_tokens=False)
        word_encoding = self._tokenizer.encode(
            probe.split(), is_pretokenized=True, add_special_tokens=False
        )
        self._ignores_white_space = text_encoding.ids == word_encoding.ids

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(self._tokenizer, np.min_scalar_type(self.id_count))

    def encode(self, texts: pa.Array) -> list[TokenizedText]:
        """Tokenize texts without truncation or special tokens. Null texts are treated as empty."""
        if not self._ignores_white_space:
            return [self._encode_text(text or "") for text in texts.to_pylist()]
        words = Words(texts)
        token_ids, lengths = self._cache.encode(words)
        token_offsets = lengths_to_offsets(lengths)
        last_bytes = np.frombuffer(words.buffer, np.uint8)[words.offsets[1:] - 2]
        ends_sentence = np.isin(last_bytes, list(_SENTENCE_MARKS.encode()))
        tokenized = []
        for start, stop in pairwise(words.first.tolist()):
            sentence_ends = (
                token_offsets[start + 1 : stop + 1][ends_sentence[start:stop]]
                - token_offsets[start]
            )
            tokenized.append(
                TokenizedText(
                    token_ids[token_offsets[start] : token_offsets[stop]], sentence_ends
                )
            )
        return tokenized

    def _encode_text(self, text: str) -> TokenizedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        ends = [match.end() for match in _SENTENCE_END.finditer(text)]
        token_starts = [start for start, _ in encoding.offsets]
        return TokenizedText(
            np.array(encoding.ids, np.int64), np.searchsorted(token_starts, ends)
        )


def get_worker_tokenizer(shared: Broadcast) -> BatchTokenizer:
    """Return the tokenizer for a broadcast `{"definition": ...}`. Workers reuse it and its cache across tasks."""
    if "tokenizer" not in (worker_state := shared.value):
        worker_state["tokenizer"] = BatchTokenizer(worker_state["definition"])
    return worker_state["tokenizer"]

"""Deduplicate long passages using a sparse suffix array (Grabowski and Raniszewski, 2015).

Only suffixes that start at a minimiser are sampled, about one in eighteen. Minimisers are content-defined, so every
copy of a long passage samples the same ones. Spark sorts these suffixes, and the longest common prefix (LCP) of
adjacent suffixes extends each match to the right. Sorting and comparing the reversed left contexts then extends each
match to the left. The LCP of two suffixes is the minimum of the adjacent LCPs between them, so a third suffix that
sorts between two copies can't hide their match. Longer passages are covered by overlapping matches of successive suffixes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ruckmart.llm.arrays import changes, lengths_to_offsets, row_keys
from ruckmart.llm.batches import Batches, columns, slice_batches, rebatch_by_key
from ruckmart.llm.passages import (
    LOCATION_SCHEMA,
    DUPLICATE_SPAN_SCHEMA,
    MinimiserConfig,
    build_duplicate_spans,
    remove_duplicate_spans,
)
from ruckmart.llm.words import Words

_NO_WORD = -1


def _sample_suffixes(
    batches: Batches, config: MinimiserConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each sampled suffix and its left context, limited to the windows that selected its minimiser."""
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        shared, locations = config.addressed(batch, words, config.stretches(words))
        left_context = pa.array(
            words.passages(shared.start, shared.anchor), pa.binary()
        )
        suffix = pa.array(words.passages(shared.anchor, shared.stop), pa.binary())
        yield pa.record_batch({**locations, "before": left_context, "suffix": suffix})


def _read(
    word_ids: np.ndarray, origins: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Gather the word ids at `offsets` from each origin into a row, padded with `_NO_WORD` beyond its length."""
    gathered = word_ids.take(origins[:, None] + offsets, mode="clip")
    return np.where(np.arange(len(offsets)) < lengths[:, None], gathered, _NO_WORD)


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length, in words, of each row's longest common prefix with the previous row."""
    matches = (rows[1:] == rows[:-1]) & (rows[1:] != _NO_WORD)
    return np.concatenate([[0], np.logical_and.accumulate(matches, axis=1).sum(axis=1)])


def _extend_matches(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Find matches of `window` words spanning each suffix's start. Suffixes must be sorted within each bucket."""
    for batch in rebatch_by_key(slice_batches(batches, "before", "suffix"), "bucket"):
        words = Words(
            pc.binary_join_element_wise(batch["before"], batch["suffix"], b"")
        )
        word_ids, offsets = words.ids(), np.arange(window)
        left_lengths = pc.count_substring(batch["before"], " ").to_numpy()
        right_lengths = words.counts - left_lengths
        anchors = words.first[:-1] + left_lengths

        right_lcp = _common_prefix_lengths(
            _read(word_ids, anchors, offsets, right_lengths)
        )
        right_lcp[changes(batch["bucket"].to_numpy())] = 0
        reversed_contexts = _read(word_ids, anchors - 1, -offsets, left_lengths)
        left_order = np.argsort(row_keys(reversed_contexts))
        left_lcp = _common_prefix_lengths(reversed_contexts[left_order])
        left_rank = np.argsort(left_order)

        corpus_order = np.lexsort(columns(batch, "start", "version", "doc"))
        rows, starts = words.windows(window)
        window_at_anchor = (
            lengths_to_offsets(words.counts - window + 1)[:-1] + left_lengths
        )
        first_occurrences = np.arange(len(rows))
        for n_left in range(left_lengths.max() + 1):
            # Suffixes in the same group match on `n_left` words to the left and `window - n_left` to the right.
            group_keys = (
                np.cumsum(right_lcp < window - n_left) << 32
                | np.cumsum(left_lcp < n_left)[left_rank]
            )
            eligible_rows = corpus_order[
                ((left_lengths >= n_left) & (right_lengths >= window - n_left))[
                    corpus_order
                ]
            ]
            _, first_idx, inverse = np.unique(
                group_keys[eligible_rows], return_index=True, return_inverse=True
            )
            window_idx = window_at_anchor[eligible_rows] - n_left
            first_occurrences[window_idx] = window_idx[first_idx[inverse]]
        yield build_duplicate_spans(
            batch, words, window, rows, starts - words.first[rows], first_occurrences
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    minimiser_words: int = 16,
    bucket_size: int = 256,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also starts earlier in the corpus.

    There are no false negatives. Corpus order is by `doc_id`, then by position in `text`, and the first occurrence is
    kept. Words are compared exactly, ignoring the whitespace between them. The result has one row per input row:

    - `doc_id`, and `text` without the removed words and their trailing whitespace
    - `n_words` before removal, and `n_removed`
    - `removed`: the zero-based spans of removed words, with `stop` exclusive

    Null texts stay null and have no words, and texts shorter than `min_words` are unchanged. Texts are never truncated.
    Rows with the same id and text count as one document and get the same result. Different texts with the same id
    are ordered by hash, and null ids sort last. Other columns are ignored. Empty input produces empty output.

    `minimiser_words` and `bucket_size` affect only performance.
    """
    config = MinimiserConfig(min_words, min(minimiser_words, min_words), bucket_size)

    def find_duplicate_spans(candidates: DataFrame) -> DataFrame:
        schema = f"{LOCATION_SCHEMA}, before binary, suffix binary"
        suffixes = candidates.mapInArrow(
            lambda batches: _sample_suffixes(batches, config), schema
        )
        suffix_array = suffixes.repartition("bucket").sortWithinPartitions(
            "bucket", "suffix"
        )
        return suffix_array.mapInArrow(
            lambda batches: _extend_matches(batches, min_words), DUPLICATE_SPAN_SCHEMA
        )

    return remove_duplicate_spans(documents, config, find_duplicate_spans)

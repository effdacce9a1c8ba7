"""Deduplicate word windows using super-k-mer partitioning (Li et al., 2013; Deorowicz et al., 2015).

Consecutive windows usually share a minimiser. Each such run is shuffled to the minimiser's bucket as one packed string
(a super-k-mer) instead of one string per window. Each bucket's windows are then unpacked and sorted by their exact words.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ruckmart.llm.arrays import changes, row_keys, find_runs
from ruckmart.llm.batches import Batches, slice_batches, rebatch_by_key
from ruckmart.llm.passages import (
    LOCATION_SCHEMA,
    DUPLICATE_SPAN_SCHEMA,
    MinimiserConfig,
    build_duplicate_spans,
    remove_duplicate_spans,
)
from ruckmart.llm.words import Words


def _extract_super_kmers(
    batches: Batches, config: MinimiserConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        spans = config.stretches(words)
        run_starts, run_lengths = find_runs(spans.text, spans.minimiser)
        super_kmers = replace(
            spans[run_starts], stop=spans.stop[run_starts + run_lengths - 1]
        )
        shared, locations = config.addressed(batch, words, super_kmers)
        yield pa.record_batch(
            {
                **locations,
                "packed": pa.array(
                    words.passages(shared.start, shared.stop), pa.binary()
                ),
            }
        )


def _find_first_occurrences(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Find each window's first occurrence in its bucket. Each bucket's super-k-mers must be in corpus order."""
    for batch in rebatch_by_key(slice_batches(batches, "packed"), "bucket"):
        words = Words(batch["packed"])
        rows, starts = words.windows(window)
        bucket_ids = np.cumsum(changes(batch["bucket"].to_numpy()), dtype=np.int32)
        window_keys = np.column_stack(
            [bucket_ids[rows], sliding_window_view(words.ids(), window)[starts]]
        )
        _, first_idx, inverse = np.unique(
            row_keys(window_keys), return_index=True, return_inverse=True
        )
        yield build_duplicate_spans(
            batch, words, window, rows, starts - words.first[rows], first_idx[inverse]
        )


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 20,
    minimiser_words: int = 7,
    bucket_size: int = 256,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Corpus order is by `doc_id`, then by position in `text`. Duplicates are detected on the original input, and
    words are compared exactly. The result has one row per input row:

    - `doc_id`, and `text` without the removed words and their trailing whitespace
    - `n_words` before removal, and `n_removed`
    - `removed`: the zero-based spans of removed words, with `stop` exclusive

    Null texts stay null and have no words, and texts shorter than a window are unchanged. Texts are never truncated.
    Rows with the same id and text count as one document and get the same result. Different texts with the same id
    are ordered by hash, and null ids sort last. Other columns are ignored. Empty input produces empty output.

    `minimiser_words` and `bucket_size` affect only performance.
    """
    config = MinimiserConfig(window, min(minimiser_words, window), bucket_size)

    def find_duplicate_spans(candidates: DataFrame) -> DataFrame:
        super_kmers = candidates.mapInArrow(
            lambda batches: _extract_super_kmers(batches, config),
            f"{LOCATION_SCHEMA}, packed binary",
        )
        buckets = super_kmers.repartition("bucket").sortWithinPartitions(
            "bucket", "doc", "version", "start"
        )
        return buckets.mapInArrow(
            lambda batches: _find_first_occurrences(batches, window),
            DUPLICATE_SPAN_SCHEMA,
        )

    return remove_duplicate_spans(documents, config, find_duplicate_spans)

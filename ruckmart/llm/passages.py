"""Shared logic for the two passage deduplicators: minimiser selection and duplicate span removal.

A window is a fixed number of consecutive words, and its minimiser is the word n-gram within it that has the
smallest hash (Roberts et al., 2004). Identical windows have the same minimiser at the same offset, so a window with a
unique minimiser can't be a duplicate. A first pass over the hashes alone therefore avoids shuffling most of the text.

That pass also identifies skewed minimisers, which are salted across several buckets. Each bucket is deduplicated
locally, and only its first occurrence of each window is then compared across buckets.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.llm.arrays import (
    span_mask,
    lookup_values,
    segment_ids,
    find_runs,
    splitmix64_mix,
)
from ruckmart.llm.batches import (
    Batches,
    to_list_array,
    columns,
    list_fields,
    list_lengths,
    slice_batches,
)
from ruckmart.llm.steps import (
    materialize_and_clean_shuffle,
    select_keyed_texts,
    find_shared_features,
)
from ruckmart.llm.words import Words
from ruckmart.operators.joins import lookup
from ruckmart.runtime import release_materialized

# The target bucket and source location of a run of windows. `start` is the run's word offset in the document.
LOCATION_SCHEMA = "bucket long, is_split boolean, doc long, version long, start int"
# A confirmed duplicate span or, if `digest` is set, a window's first occurrence within one salted bucket.
DUPLICATE_SPAN_SCHEMA = "doc long, version long, start int, stop int, digest binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Stretches:
    """Runs of consecutive windows that share a minimiser. Word indices refer to a single `Words` instance."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    minimiser: np.ndarray

    def __getitem__(self, selector: np.ndarray) -> "Stretches":
        return Stretches(
            **{name: values[selector] for name, values in vars(self).items()}
        )


@dataclass(frozen=True)
class MinimiserConfig:
    """Settings for windows of `window` words with minimisers of `gram` words.

    Each bucket holds about `bucket_size` occurrences of a minimiser, or the square root of its count if that is larger.
    """

    window: int
    gram: int
    bucket_size: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a minimiser needs at least one word, and no more than a window has"
            )

    def stretches(self, words: Words) -> Stretches:
        """Group windows into runs by `anchor`, the word position of their leftmost minimiser."""
        hashes = words.gram_hashes(self.gram)
        position_mask = np.uint64(0xFFFFFFFF)
        rolling_min = (hashes & ~position_mask) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        grams_per_window = self.window - self.gram + 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        text_ids, starts = words.windows(self.window)
        anchors = (rolling_min[starts] & position_mask).astype(np.int64)
        run_starts, run_lengths = find_runs(anchors)
        start = starts[run_starts]
        anchor = anchors[run_starts]
        return Stretches(
            text_ids[run_starts],
            start,
            start + run_lengths - 1 + self.window,
            anchor,
            hashes[anchor].view(np.int64),
        )

    def addressed(
        self, batch: pa.RecordBatch, words: Words, stretches: Stretches
    ) -> tuple[Stretches, dict]:
        """Return the runs whose minimiser has a `shared` count above one, and their `LOCATION_SCHEMA` columns."""
        counts = lookup_values(
            stretches.minimiser,
            *list_fields(batch["shared"], "feature", "count"),
            default=1
        )
        stretches, counts = stretches[counts > 1], counts[counts > 1]
        doc, version = (
            values[stretches.text] for values in columns(batch, "doc", "version")
        )
        start = stretches.start - words.first[stretches.text]
        num_buckets = np.ceil(
            np.minimum(counts / self.bucket_size, np.sqrt(counts))
        ).astype(np.uint64)
        salt = (
            splitmix64_mix(splitmix64_mix(doc.view(np.uint64)) + start.view(np.uint64))
            % num_buckets
        )
        bucket_columns = {
            "bucket": stretches.minimiser + salt.view(np.int64),
            "is_split": num_buckets > 1,
        }
        return stretches, {
            **bucket_columns,
            "doc": doc,
            "version": version,
            "start": start.astype(np.int32),
        }


def build_duplicate_spans(
    batch: pa.RecordBatch,
    words: Words,
    window_size: int,
    rows: np.ndarray,
    offsets: np.ndarray,
    earliest: np.ndarray,
) -> pa.RecordBatch:
    """Build the `DUPLICATE_SPAN_SCHEMA` records for a batch of complete buckets.

    Windows are listed row by row, and each starts `offsets` words into its row of `batch`, whose text is in `words`.
    For each window, `earliest` holds the index of the earliest identical window in its bucket.
    """
    is_split, doc, version, start = (
        values[rows] for values in columns(batch, "is_split", "doc", "version", "start")
    )
    start = (start + offsets).astype(np.int32)
    is_duplicate = (
        (doc != doc[earliest])
        | (version != version[earliest])
        | (start != start[earliest])
    )
    duplicates = np.flatnonzero(is_duplicate)
    run_starts, run_lengths = find_runs(
        rows[duplicates], duplicates - np.arange(len(duplicates))
    )
    candidates = np.flatnonzero(is_split & (earliest == np.arange(len(rows))))
    positions = words.first[rows[candidates]] + offsets[candidates]
    digests = [
        hashlib.sha256(passage).digest()
        for passage in words.passages(positions, positions + window_size)
    ]
    selected = np.concatenate([duplicates[run_starts], candidates])
    lengths = (
        np.concatenate([run_lengths - 1, np.zeros_like(candidates)]).astype(np.int32)
        + window_size
    )
    spans = {
        "doc": doc[selected],
        "version": version[selected],
        "start": start[selected],
        "stop": start[selected] + lengths,
    }
    return pa.record_batch(
        {**spans, "digest": pa.array([None] * len(run_starts) + digests, pa.binary())}
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    text_ids = segment_ids(list_lengths(batch["repeats"]))
    versions, starts, stops = list_fields(batch["repeats"], "version", "start", "stop")
    same_version = versions == batch["version"].to_numpy()[text_ids]
    is_removed = span_mask(
        len(words),
        (starts + words.first[text_ids])[same_version],
        (stops + words.first[text_ids])[same_version],
    )
    word_text_ids = segment_ids(words.counts)
    starts, lengths = find_runs(is_removed, word_text_ids)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    text_ids = word_text_ids[starts]

    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    source_starts = words.source_starts()
    for run_start, run_length in zip(*find_runs(text_ids)):
        text_id, spans = text_ids[run_start], slice(run_start, run_start + run_length)
        word_bounds = np.column_stack(
            [starts[spans], starts[spans] + lengths[spans]]
        ).ravel()
        byte_bounds = [
            0,
            *source_starts[
                word_bounds[word_bounds < words.first[text_id + 1]]
            ].tolist(),
            len(texts[text_id]),
        ]
        texts[text_id] = b"".join(
            texts[text_id][start:stop]
            for start, stop in zip(byte_bounds[::2], byte_bounds[1::2])
        )

    starts = starts - words.first[text_ids]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "stop"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(text_ids, lengths, len(batch)).astype(np.int64),
            "removed": to_list_array(
                spans, np.bincount(text_ids, minlength=len(batch))
            ),
        }
    )


def remove_duplicate_spans(
    documents: DataFrame,
    config: MinimiserConfig,
    find_duplicates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Remove the spans reported by `find_duplicates` from `documents`.

    `find_duplicates` takes the documents with `shared` minimisers and returns `DUPLICATE_SPAN_SCHEMA` rows.
    """

    def extract_minimisers(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            stretches = config.stretches(Words(batch["text"]))
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(stretches.text),
                    "feature": stretches.minimiser,
                }
            )

    keyed_df = select_keyed_texts(documents)
    minimisers_df = materialize_and_clean_shuffle(
        keyed_df.select("doc", "text").mapInArrow(
            extract_minimisers, "doc long, feature long"
        )
    )
    shared_df = materialize_and_clean_shuffle(
        find_shared_features(minimisers_df, "doc")
    )
    release_materialized(minimisers_df)

    # Both joins need the texts partitioned by `doc`, so Spark shuffles them once and reuses the exchange.
    spans_df = find_duplicates(lookup(keyed_df, shared_df, ["doc"], "inner"))
    is_confirmed = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_confirmed, F.col("doc"))
    ).orderBy("doc", "version", "start")
    duplicates_df = spans_df.withColumn("place", F.rank().over(digest_window)).where(
        is_confirmed | (F.col("place") > 1)
    )
    doc_spans_df = duplicates_df.groupBy("doc").agg(
        F.collect_set(F.struct("version", "start", "stop")).alias("repeats")
    )
    return lookup(keyed_df, doc_spans_df, ["doc"]).mapInArrow(
        lambda batches: map(_remove_spans, slice_batches(batches, "text")),
        _RESULT_SCHEMA,
    )

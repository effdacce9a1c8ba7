"""Document quality scoring with heuristic rules and a classifier over hashed word and character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.llm.arrays import changes, segment_ids, find_runs, splitmix64_mix
from ruckmart.llm.batches import Batches, slice_bounds, slice_batches, use_small_batches
from ruckmart.llm.logistic import LinearModel, SparseRows, fit_calibrated
from ruckmart.llm.words import Words

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
_MULTIPLIER = np.uint32(0x9E3779B1)
_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, probability double"
)


@dataclass(frozen=True)
class Thresholds:
    """Quality filter limits: minimum word count, maximum percentage of repeated words and minimum probability."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher for word and character n-grams of the given orders, using `bits`-bit hashes (at most 20)."""

    word_orders: tuple[int, ...] = (1, 2)
    character_orders: tuple[int, ...] = (3,)
    bits: int = 18

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 20:
            raise ValueError("features must have from 1 to 20 bits")

    def _keys(self, words: Words) -> Iterator[np.ndarray]:
        """Yield arrays of 32-bit n-gram keys, with the text index in the high bits and the hash in the low bits."""
        for order in self.word_orders:
            text_ids, starts = words.windows(order)
            hashes = words.gram_hashes(order)[starts] >> np.uint64(64 - self.bits)
            yield text_ids.astype(np.uint32) << self.bits | hashes.astype(np.uint32)
        decoded = [
            text.decode(errors="replace")
            for text in words.passages(words.first[:-1], words.first[1:])
        ]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        text_ids = np.repeat(
            np.arange(len(decoded), dtype=np.uint32) << self.bits,
            [len(text) for text in decoded],
        )
        for order in self.character_orders:
            count = max(len(code_points) - order + 1, 0)
            hashes = np.full(count, order, np.uint32)
            for offset in range(order):
                hashes = (hashes + code_points[offset : offset + count]) * _MULTIPLIER
            yield (text_ids[:count] | hashes >> 32 - self.bits)[
                text_ids[:count] == text_ids[order - 1 :]
            ]

    def rows(self, words: Words) -> SparseRows:
        """Return one sparse row per text. Values are square roots of relative frequencies, giving unit L2 norm."""
        keys = np.sort(np.concatenate(list(self._keys(words))))
        run_starts, counts = find_runs(keys)
        text_starts = np.searchsorted(
            keys, np.arange(len(words.first), dtype=np.uint32) << self.bits
        )
        lengths = np.diff(np.searchsorted(run_starts, text_starts))
        frequencies = counts.astype(np.float32) / np.repeat(
            np.diff(text_starts).astype(np.float32), lengths
        )
        return SparseRows(
            lengths,
            (keys[run_starts] & (1 << self.bits) - 1).view(np.int32),
            np.sqrt(frequencies),
        )


@dataclass(frozen=True)
class QualityModel:
    hasher: NgramHasher
    classifier: LinearModel


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    hasher: NgramHasher = NgramHasher(),
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict the probability that a document's `quality` in `labels` is 1 rather than 0.

    The model is fitted on the full text of at most `max_examples` labelled documents, sampled by a seeded hash of
    their id. Null, conflicting and unmatched labels are dropped, and rows are deduplicated. With fewer than three
    examples of either class, the model predicts the smoothed positive rate for every document, or 0.5 if there are
    no examples.
    """

    def fit(batches: Batches) -> Iterator[pa.RecordBatch]:
        if sample := list(slice_batches(batches, "text")):
            features = SparseRows.stack(
                [hasher.rows(Words(batch["text"])) for batch in sample]
            )
            model = fit_calibrated(
                features,
                pa.Table.from_batches(sample)["is_good"].to_numpy(),
                1 << hasher.bits,
                penalty,
            )
            yield pa.record_batch(
                {"weights": [model.weights.tobytes()], "intercept": [model.intercept]}
            )

    valid_labels_df = labels.groupBy("doc_id").agg(
        F.min("quality").alias("low"), F.max("quality").alias("high")
    )
    valid_labels_df = valid_labels_df.where(F.col("low") == F.col("high")).select(
        "doc_id", (F.col("low") > 0).alias("is_good")
    )
    matched_df = valid_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    labelled_df = (
        documents.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(sampled_df), "doc_id")
        .distinct()
    )
    train_df = labelled_df.orderBy(F.xxhash64("doc_id", "text")).limit(max_examples)
    # Fit in a single task so that only the model weights are collected to the driver.
    model_rows = (
        train_df.coalesce(1)
        .mapInArrow(fit, "weights binary, intercept double")
        .collect()
    )
    weights, intercept = model_rows[0] if model_rows else (bytes(4 << hasher.bits), 0.0)
    return QualityModel(
        hasher, LinearModel(np.frombuffer(weights, np.float32), intercept)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in that text."""
    text_ids, starts = words.windows(ngram_size)
    keys = (
        words.gram_hashes(ngram_size)[starts]
        ^ splitmix64_mix(np.arange(len(words.counts), dtype=np.uint64))[text_ids]
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~changes(keys[order]))
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[order[np.concatenate([duplicates, duplicates - 1])], None]
        + np.arange(ngram_size)
    ] = True
    return np.bincount(
        segment_ids(words.counts)[is_repeated], minlength=len(words.counts)
    )


def _assess(
    texts: pa.Array, model: QualityModel, thresholds: Thresholds
) -> pa.StructArray:
    words = Words(texts)
    raw_texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.buffer, np.uint8) >> 6 == 0b10
    )
    bounds = words.offsets[words.first]
    repeat_counts = _count_repeated_words(words)
    fails_rules = (words.counts < thresholds.min_words) | (
        100 * repeat_counts > thresholds.max_repeat_percent * words.counts
    )
    probability = model.classifier.probabilities(model.hasher.rows(words))
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(bounds - np.searchsorted(continuation_offsets, bounds))
        - words.counts,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": repeat_counts,
        "base_failed": fails_rules,
        "kept": ~fails_rules & (probability >= thresholds.min_probability),
        "probability": probability,
    }
    return pa.record_batch(metrics).to_struct_array()


def assess_text(
    text: Column, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> Column:
    """Return a struct of quality metrics and filter flags for the untruncated text. Null is treated as empty.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words in trigrams that occur more than once
    - `base_failed`: too few words, or too many repeated words
    - `probability` of good quality, and `kept`: not `base_failed`, and a probability at or above the threshold
    """

    def assess(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _assess(texts.slice(*bounds), model, thresholds)
                for bounds in slice_bounds(texts)
            ]
        )

    return F.arrow_udf(assess, _ASSESSMENT_SCHEMA)(text.cast("string"))


def assess_documents(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return `doc_id` and the `assess_text` fields for every row, including duplicates and null ids.

    Input columns other than `doc_id` and `text` are ignored.
    """
    use_small_batches(documents.sparkSession)
    assessed_df = documents.select(
        "doc_id", assess_text(F.col("text"), model, thresholds).alias("assessment")
    )
    return assessed_df.select("doc_id", "assessment.*")


def filter_by_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows whose `text` passes the quality filter, unchanged and without a shuffle."""
    use_small_batches(documents.sparkSession)
    return documents.where(assess_text(F.col("text"), model, thresholds)["kept"])

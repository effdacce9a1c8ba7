"""Task-local operations on word shingle sets: construction, delta encoding and Jaccard similarity comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ruckmart.llm.arrays import (
    changes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from ruckmart.llm.batches import list_lengths
from ruckmart.llm.words import Words

# Maximum number of shingles per matrix product, and of index entries per batch of posting list probes.
_PRODUCT_COLUMNS = 2048
_PROBES = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under `shingle_size` words is one shingle."""
    words = Words(texts, lower=True)
    hashes = words.gram_hashes(shingle_size).view(np.int64)
    sets = []
    for start, stop in pairwise(words.first.tolist()):
        if 0 < stop - start < shingle_size:
            text_hash = xxhash.xxh3_64_digest(
                words.buffer[words.offsets[start] : words.offsets[stop]]
            )
            sets.append(np.frombuffer(text_hash, "<i8"))
        else:
            sorted_hashes = np.sort(hashes[start : max(stop - shingle_size + 1, start)])
            sets.append(sorted_hashes[changes(sorted_hashes)])
    return sets


def _isin_sorted(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    return (
        sorted_set.take(np.searchsorted(sorted_set, values), mode="clip") == values
        if len(sorted_set)
        else values != values
    )


@dataclass(frozen=True)
class SetBlock:
    """A block of similar sets, each delta-encoded as its symmetric difference from a common `pivot` set."""

    pivot: np.ndarray
    differences: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> "SetBlock":
        """Build a block whose pivot contains the shingles present in a majority of the sets."""
        all_shingles = np.sort(np.concatenate(sets))
        run_starts, counts = find_runs(all_shingles)
        pivot = all_shingles[run_starts[2 * counts > len(sets)]]
        differences = [
            np.setxor1d(shingles, pivot, assume_unique=True) for shingles in sets
        ]
        return cls(
            pivot,
            np.concatenate(differences),
            np.array([len(difference) for difference in differences]),
        )

    @classmethod
    def from_arrow(cls, block: pa.StructScalar) -> "SetBlock":
        differences = block["differences"].values
        return cls(
            block["pivot"].values.to_numpy(),
            differences.flatten().to_numpy(),
            list_lengths(differences),
        )

    def each_difference(self) -> list[np.ndarray]:
        return np.split(self.differences, lengths_to_offsets(self.lengths)[1:-1])

    def sets(self) -> Iterator[np.ndarray]:
        return (
            np.setxor1d(self.pivot, difference, assume_unique=True)
            for difference in self.each_difference()
        )

    def _signs(self) -> np.ndarray:
        """Return 1 for each difference that adds a shingle to the pivot, and -1 for each that removes one."""
        return np.where(_isin_sorted(self.differences, self.pivot), -1, 1)

    def _per_set(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(segment_ids(self.lengths), values, len(self.lengths)).astype(
            np.int64
        )

    def near_pivot(self, threshold: Fraction) -> np.ndarray:
        """Return a mask of the sets within half the maximum Jaccard distance of the pivot.

        By the triangle inequality, every pair of these sets meets the similarity threshold.
        """
        radius = (1 - threshold) / 2
        union_sizes = len(self.pivot) + self._per_set(self._signs() > 0)
        return self.lengths * radius.denominator <= union_sizes * radius.numerator

    def _dense(self, signs: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.lengths), len(shingles)), np.float32)
        mask = _isin_sorted(self.differences, shingles)
        matrix[
            segment_ids(self.lengths)[mask],
            np.searchsorted(shingles, self.differences[mask]),
        ] = signs[mask]
        return matrix

    def links(self, other: "SetBlock", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the set pairs from this block and `other` that meet the Jaccard threshold.

        Only the two pivots are intersected in full. The differences then give this pivot's overlap with each set in
        `other`, and from that the overlap of every pair.
        """
        signs, other_signs = self._signs(), other._signs()
        pivot_overlap = _isin_sorted(self.pivot, other.pivot).sum()
        pivot_set_overlaps = pivot_overlap + other._per_set(
            other_signs * _isin_sorted(other.differences, self.pivot)
        )
        overlaps = (
            pivot_set_overlaps
            + self._per_set(signs * _isin_sorted(self.differences, other.pivot))[
                :, None
            ]
        )
        shared_differences = np.intersect1d(self.differences, other.differences)
        for start in range(0, len(shared_differences), _PRODUCT_COLUMNS):
            shingles = shared_differences[start : start + _PRODUCT_COLUMNS]
            overlaps += (
                self._dense(signs, shingles) @ other._dense(other_signs, shingles).T
            ).astype(np.int64)
        size_sums = (
            (len(self.pivot) + self._per_set(signs))[:, None]
            + len(other.pivot)
            + other._per_set(other_signs)
        )
        return (
            overlaps * threshold.denominator
            >= (size_sums - overlaps) * threshold.numerator
        )


def min_component_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each node's connected component of a bipartite graph, rows first, then columns."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return np.concatenate([row_labels, col_labels])
        row_labels = new_row_labels


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix filter length. Given one global order, sets that meet the threshold share a prefix shingle."""
    return int(size * (1 - threshold)) + 1


def skip_scan(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of index entries whose sets could meet the threshold if this were their first shared shingle.

    Entries must be sorted by posting list, set size and position in the set. Entries of the same size in a list form
    a block. Each entry probes only the blocks from its own size up to the maximum that its position allows. Once an
    entry in a block fails the positional filter, all later ones would too, so the rest of the block is skipped.
    """
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator
    list_keys = np.cumsum(changes(list_ids)) << 32
    is_block_start = changes(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    max_sizes = ((sizes - positions) * overlap_denom // overlap_num - sizes).clip(
        0, 2**32 - 1
    )
    block_counts = (
        np.searchsorted(
            (list_keys | sizes)[block_starts], list_keys | max_sizes, "right"
        )
        - block_ids
    )
    entry_keys = block_ids << 32 | positions
    for start in range(0, len(list_ids), _PROBES):
        counts = block_counts[start : start + _PROBES].clip(min=0)
        probes = start + segment_ids(counts)
        probed_blocks = concat_ranges(block_ids[start : start + _PROBES], counts)
        candidate_sizes = sizes[block_starts[probed_blocks]]
        max_positions = (
            candidate_sizes
            + -(sizes[probes] + candidate_sizes) * overlap_num // overlap_denom
        )
        pair_counts = (
            np.searchsorted(entry_keys, probed_blocks << 32 | max_positions, "right")
            - block_starts[probed_blocks]
        )
        yield np.repeat(probes, pair_counts), concat_ranges(
            block_starts[probed_blocks], pair_counts
        )

"""Pack tokenized documents into training sequences, preserving order, using dynamic programming.

Documents are concatenated into one token stream, so the only choice is where to cut it. A cut at a document boundary
has no penalty, one at a sentence boundary has a small penalty, and one within a sentence has a larger penalty. Padding
also adds to each sequence's cost. The minimum cost of reaching a cut comes from the best earlier cut within one
sequence length, which a monotonic queue provides in constant time.

The stream is range-partitioned into shards of consecutive documents, one per task, and each is solved independently.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.llm.arrays import lengths_to_offsets, concat_ranges
from ruckmart.llm.batches import Batches, slice_batches
from ruckmart.llm.steps import RangeShards, select_keyed_texts
from ruckmart.llm.tokens import get_worker_tokenizer

_TOKENIZED_SCHEMA = "shard int, doc_id long, doc long, version long, id_bytes byte, ids binary, sentence_ends binary"
_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "padded_length long, ids binary"
)
# Spacing, in tokens, between candidate cuts within a long sentence.
_FORCED_CUT_STEP = 16


@dataclass(frozen=True)
class PackingConfig:
    """The sequence length and the penalties for cutting within a document, measured in padding tokens.

    A task packs at most about `horizon` tokens at a time, then starts a new sequence.
    """

    length: int = 2048
    sentence_cut_penalty: int = 32
    forced_cut_penalty: int = 128
    horizon: int = 1 << 22


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the cuts that minimize padding plus penalties, from the first to the last of the ascending `positions`.

    Consecutive cuts are at most `max_length` apart, so consecutive positions must be too.
    """
    # Padding is total capacity minus the fixed token count, so charging each sequence its full length is equivalent.
    costs, predecessors, queue = [0], [0], deque([0])
    for i in range(1, len(positions)):
        while positions[queue[0]] < positions[i] - max_length:
            queue.popleft()
        cost = costs[queue[0]] + max_length + penalties[i]
        costs.append(cost)
        predecessors.append(queue[0])
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[i] for i in reversed(cut_indices)]


def _candidate_cuts(
    document_bounds: np.ndarray, sentence_ends: np.ndarray, rules: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions in the token stream and their penalties."""
    bounds, first_indices = np.unique(
        np.concatenate([document_bounds, sentence_ends]), return_index=True
    )
    penalties = np.where(
        first_indices < len(document_bounds), 0, rules.sentence_cut_penalty
    )
    gaps = np.diff(bounds)
    step = np.gcd(_FORCED_CUT_STEP, rules.length)
    counts = np.where(
        gaps > min(rules.forced_cut_penalty, rules.length), (gaps - 1) // step, 0
    )
    forced_cuts = np.repeat(bounds[:-1], counts) + step * concat_ranges(
        np.ones_like(counts), counts
    )
    idx = np.searchsorted(bounds, forced_cuts)
    return (
        np.insert(bounds, idx, forced_cuts).tolist(),
        np.insert(penalties, idx, rules.forced_cut_penalty).tolist(),
    )


@dataclass(frozen=True)
class _Document:
    doc_id: int | None
    copy: int
    ids: np.ndarray
    sentence_ends: np.ndarray


def _pack(
    documents: list[_Document], first_sequence_id: int, rules: PackingConfig
) -> pa.RecordBatch:
    bounds = lengths_to_offsets([len(document.ids) for document in documents])
    sentence_ends = np.concatenate(
        [document.sentence_ends + start for document, start in zip(documents, bounds)]
    )
    cuts = np.array(
        find_optimal_cuts(*_candidate_cuts(bounds, sentence_ends, rules), rules.length)
    )
    offsets = np.union1d(bounds, cuts)
    doc_indices, seq_indices = (
        np.searchsorted(starts, offsets[:-1], side="right") - 1
        for starts in (bounds, cuts)
    )
    seq_lengths = np.diff(cuts)[seq_indices]
    token_ids = np.concatenate([document.ids for document in documents], dtype="<u4")
    buffers = [
        None,
        pa.py_buffer((offsets * token_ids.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in documents], pa.int64()
            ).take(doc_indices),
            "copy": np.array([document.copy for document in documents])[doc_indices],
            "start": offsets[:-1] - bounds[doc_indices],
            "length": np.diff(offsets),
            "doc_tokens": np.diff(bounds)[doc_indices],
            "sequence_id": first_sequence_id + seq_indices,
            "offset": offsets[:-1] - cuts[seq_indices],
            "padded_length": np.where(
                seq_lengths & (seq_lengths - 1), rules.length, seq_lengths
            ),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _chunk_documents(
    batches: Batches, chunk_tokens: int
) -> Iterator[tuple[int, list[_Document]]]:
    """Yield (shard id, documents) chunks of about `chunk_tokens` tokens from a task's single shard."""
    documents = []
    num_tokens = 0
    copy_index = 0
    last_doc = None
    for row in (
        row for batch in slice_batches(batches, "ids") for row in batch.to_pylist()
    ):
        copy_index = copy_index + 1 if row["doc"] == last_doc else 0
        last_doc = row["doc"]
        token_ids = np.frombuffer(row["ids"], f"u{row['id_bytes']}")
        documents.append(
            _Document(
                row["doc_id"],
                copy_index,
                token_ids,
                np.frombuffer(row["sentence_ends"], np.int32),
            )
        )
        if (num_tokens := num_tokens + len(token_ids)) >= chunk_tokens:
            yield row["shard"], documents
            documents, num_tokens = [], 0
    if documents:
        yield row["shard"], documents


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    rules: PackingConfig = PackingConfig(),
    shard_documents: int = 8192,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and pack the documents into sequences in `doc_id` order.

    The result has one row for each piece of a document in a sequence, and every token belongs to exactly one piece:

    - `doc_id`; `copy`, a 0-based index among the rows sharing that id; `doc_tokens`, the document's total token count
    - `start` and `length` of the piece within its document, and its `ids` as little-endian unsigned 32-bit integers
    - `sequence_id`, which increases in corpus order but is not consecutive, and the piece's `offset` in that sequence
    - `padded_length` of the sequence: the configured length, or its unpadded length if that is a power of two

    A null or empty text yields only `eos_token_id`, and a long text spans several sequences. Duplicate rows are each
    packed. Documents with a null id come last. Other columns are ignored. Empty input produces an empty result. The
    result doesn't depend on input partitioning.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )
    keyed_texts = select_keyed_texts(documents)
    shards = RangeShards(
        keyed_texts.select("doc", F.lit(1).alias("weight")), shard_documents
    )

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer = get_worker_tokenizer(tokenizer_broadcast)
        id_dtype = np.min_scalar_type(max(tokenizer.id_count, eos_token_id))
        eos_bytes = np.array([eos_token_id], id_dtype).tobytes()
        for batch in slice_batches(batches, "text"):
            encodings = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {
                    "shard": shards.of_keys(batch["doc"]),
                    **{name: batch[name] for name in ("doc_id", "doc", "version")},
                    "id_bytes": np.full(len(batch), id_dtype.itemsize, np.int8),
                    "ids": [
                        encoding.ids.astype(id_dtype).tobytes() + eos_bytes
                        for encoding in encodings
                    ],
                    "sentence_ends": [
                        encoding.sentence_ends.astype(np.int32).tobytes()
                        for encoding in encodings
                    ],
                }
            )

    def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for shard, chunk in _chunk_documents(batches, rules.horizon):
            pieces = _pack(chunk, max(next_sequence_id, shard << 32), rules)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    tokenized = keyed_texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA).repartitionById(
        shards.count, "shard"
    )
    return tokenized.sortWithinPartitions("doc", "version").mapInArrow(
        pack, _PIECE_SCHEMA
    )

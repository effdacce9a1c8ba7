"""Tests for sequence packing. Cuts are checked against exhaustive search, and token IDs against the tokenizer."""

import os
import random
import zlib
from collections import defaultdict
from itertools import compress, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ruckmart.llm import queries, tokens
from ruckmart.llm.packing import PackingConfig, find_optimal_cuts, pack_documents
from tests.comparing import rows
from tests.llm.corpora import make_corpus_df, generate_text

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 3.14!  ΟΔΟΣ İ J\u030c \u0301e 😀\xa0x\x1cy \xa0 a<|endoftext|>B <|ENDOFTEXT|>",
]
EDGE_CASE_TEXTS += ["z" * 5000, "no end " * 900, "Éa, Éa. ÉA!. it's. ß, ."]


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("seed", range(20))
def test_cuts_minimize_total_cost(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *(rng.randint(1, 9) for _ in range(10))]).tolist()
    penalties = {position: rng.choice([0, 3, 12]) for position in positions}

    def compute_cost(cuts):
        segments = [(stop - start, stop) for start, stop in pairwise(cuts)]
        return sum(
            16 - length + penalties[stop] if length <= 16 else 10**6
            for length, stop in segments
        )

    candidates = (
        list(compress(positions, (1, *mask, 1))) for mask in product((0, 1), repeat=9)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 16)
    ) == min(map(compute_cost, candidates))


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "_CACHE_TOKENS", 500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    cached_tokenizer = tokens.BatchTokenizer(tokenizer.to_str())
    for text in [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60, vocabulary=150) for seed in range(30)),
    ]:
        assert (
            cached_tokenizer.encode(pa.array([text]))[0].ids.tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_sequences_contain_every_token_once_and_in_order(spark, name):
    documents = list(
        enumerate(
            [
                None,
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *(generate_text(seed, seed) for seed in range(90)),
            ]
        )
    )
    documents = [documents[0], *documents, (None, "last")]
    config = PackingConfig(length=200, horizon=5000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    def pack(records):
        pieces = pack_documents(
            make_corpus_df(spark, records),
            get_tokenizer_path(name),
            1,
            config,
            shard_documents=32,
        ).collect()
        return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))

    pieces = pack(documents)
    sequence_lengths = defaultdict(int)
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert (piece.offset, piece.start) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id, piece.copy]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        ids_by_doc[piece.doc_id, piece.copy] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in documents
    ]
    assert list(ids_by_doc.values()) == expected
    assert max(sequence_lengths.values()) <= 200
    for piece in pieces:
        length = sequence_lengths[piece.sequence_id]
        assert piece.padded_length == (length if length.bit_count() == 1 else 200)
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id, piece.copy])
    assert pack(documents[::-1]) == pieces


def test_splits_at_sentence_boundary_only_to_reduce_sequence_count(spark):
    def get_piece_lengths(*texts):
        config = PackingConfig(length=10, sentence_cut_penalty=2, forced_cut_penalty=20)
        pieces_df = pack_documents(
            make_corpus_df(spark, list(enumerate(texts))),
            get_tokenizer_path(),
            1,
            config,
        )
        return rows(pieces_df, "sequence_id", "doc_id", "length")

    assert get_piece_lengths("a a a a a", "a a. a a a") == [(0, 0, 6), (1, 1, 7)]
    assert get_piece_lengths("a a a a a", "a a. a a a", "a a a a") == [
        (0, 0, 6),
        (0, 1, 3),
        (1, 1, 4),
        (1, 2, 5),
    ]
    assert get_piece_lengths() == []


def test_sample_is_packed_with_low_padding_overhead(spark, sample_folder):
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    documents = rows(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        for doc_id, text in documents
    }
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    num_packed_tokens = sum(piece.length for piece in pieces)
    assert (
        num_packed_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.96 * 2048 * len({piece.sequence_id for piece in pieces})
    )

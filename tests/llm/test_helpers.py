"""Tests for the helpers shared by the operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ruckmart.llm.batches import SLICE_BYTES, slice_batches, rebatch_by_key
from ruckmart.llm.expressions import prefix_sums
from ruckmart.llm.steps import RangeShards
from ruckmart.llm.words import Words
from tests.llm.corpora import WORD_PATTERN

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abÄ\0 \t\n\x0b\x1c\xa0😀") | st.text("ab", min_size=20),
    max_size=6,
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in WORD_PATTERN.findall(text or "")]
    indices = np.arange(len(words))
    assert [word.decode() for word in words.passages(indices, indices + 1)] == [
        f"{word} " for word in expected
    ]
    assert words.counts.tolist() == [
        len(WORD_PATTERN.findall(text or "")) for text in texts
    ]
    assert words.hashes.tolist() == [
        Words(pa.array([word])).hashes[0] for word in expected
    ]
    assert len(set(words.hashes)) == len(set(words.ids())) == len(set(expected))


def test_slicing_limits_batch_size_and_rebatching_keeps_keys_together():
    keys = [1, 1, 2, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    batch = pa.record_batch(
        {"key": keys, "text": ["x" * (SLICE_BYTES // 2)] * len(keys)}
    )
    assert max(len(chunk) for chunk in slice_batches([batch], "text")) == 2
    rebatched_keys = [
        chunk["key"].to_pylist()
        for chunk in rebatch_by_key(slice_batches([batch], "text"), "key")
    ]
    assert rebatched_keys == [[1, 1], [2] * 6 + [3], [4, 4], [5]]


def test_prefix_sums_handle_any_array_length(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(length)),) for length in (0, 1, 2, 8, 9, 50)], "values array<int>"
    )
    for values, sums in arrays_df.select(
        "values", prefix_sums(F.col("values"))
    ).collect():
        assert sums == list(accumulate(values, initial=0))


def test_range_shards_are_balanced_ordered_and_independent_of_partitioning(spark):
    keys_df = spark.range(20_000).select(
        (F.col("id") * F.col("id")).alias("key"), F.lit(1).alias("weight")
    )
    squares = pa.array(np.arange(20_000) ** 2)
    shard_ids = RangeShards(keys_df, 1000).of_keys(squares).to_numpy()
    assert (np.diff(shard_ids) >= 0).all() and np.bincount(shard_ids).max() < 2000
    assert (
        RangeShards(keys_df.repartition(3), 1000).of_keys(squares).to_numpy()
        == shard_ids
    ).all()

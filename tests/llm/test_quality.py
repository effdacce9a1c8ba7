"""Test the heuristic quality rules against a Python reference, and the classifier on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ruckmart.llm.quality import (
    assess_documents,
    filter_by_quality,
    train_quality_model,
)
from ruckmart.llm.queries import read_table
from tests.comparing import rows
from tests.llm.corpora import WORD_PATTERN, make_corpus_df, generate_text, table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def labels(spark, records):
    return table(spark, records, doc_id=pa.int64(), quality=pa.int32())


def figures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_and_filtering_on_edge_case_text_without_labels(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a\nb\na\n a\na\r\na",
        "é😀\xa0<b> #",
        "x y z",
        "x y z",
        "x x x x",
    ]
    texts += [generate_text(0, 200_000, vocabulary=60)]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        *(
            f"{generate_text(2, 25)} {generate_text(3, n_filler)} {generate_text(2, 25)}"
            for n_filler in (49, 50)
        ),
    ]
    records = [*enumerate(texts), (1, "")]
    documents_df = make_corpus_df(spark, [(None, "no id"), *records])
    model = train_quality_model(documents_df, labels(spark, []))
    expected = [
        (None, *figures("no id")),
        *sorted((doc_id, *figures(text or "")) for doc_id, text in records),
    ]
    assert (
        rows(assess_documents(documents_df, model), "doc_id", *METRIC_COLUMNS)
        == expected
    )
    filtered_df = filter_by_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert rows(filtered_df, "doc_id") == [(row[0],) for row in expected if not row[-1]]
    assert assess_documents(make_corpus_df(spark, []), model).collect() == []


def test_training_excludes_invalid_labels_and_respects_max_examples(spark):
    documents_df = make_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 60)) for doc_id in (1, 1, 2, 3, 4, 5, 6)]
    )
    labels_df = labels(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 1),
            (5, None),
            (6, 0),
            (6, 1),
            (7, 0),
            (None, 0),
        ],
    )
    assert train_quality_model(
        documents_df, labels_df
    ).classifier.intercept == pytest.approx(np.log(5))
    assert train_quality_model(
        documents_df, labels_df, max_examples=2
    ).classifier.intercept == pytest.approx(np.log(3))


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_folder
):
    documents_df = read_table(spark, sample_folder, "documents")
    labels_df = read_table(spark, sample_folder, "labels")
    model = train_quality_model(documents_df, labels_df.where("doc_id % 2 = 0"))
    scored = (
        assess_documents(documents_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    scored = scored[~scored.base_failed]
    assert (scored.quality == 0).sum() >= 10
    assert (
        scored.kept[scored.quality == 1].mean() >= 0.98
        and scored.kept[scored.quality == 0].mean() <= 0.1
    )
    assert np.mean((scored.probability - scored.quality) ** 2) < 0.02

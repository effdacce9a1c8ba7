"""Tests that both passage deduplication implementations match each other and the brute-force reference."""

import random

import pytest

from ruckmart.llm import queries, statements
from ruckmart.llm.substring_dedup import remove_repeated_windows
from ruckmart.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import assert_tables_equal, by_key, rows
from tests.llm.corpora import (
    WORD_PATTERN,
    make_corpus_df,
    get_physical_plan,
    generate_text,
    run_sql,
    brute_force_deduplicate_windows,
)

parametrize_dedup_functions = pytest.mark.parametrize(
    "remove", [remove_repeated_passages, remove_repeated_windows]
)


@parametrize_dedup_functions
@pytest.mark.parametrize(("window", "gram", "bucket_size"), [(8, 3, 2), (12, 12, 1000)])
def test_matches_brute_force_on_highly_repetitive_text(
    spark, remove, window, gram, bucket_size
):
    rng = random.Random(window)
    documents = [
        (doc_id - 30, " ".join(rng.choices("abé", k=rng.randrange(150))))
        for doc_id in range(120)
    ]
    documents += [
        (200, "a " * 500),
        (201, "a b " * 300),
        (202, None),
        (203, ""),
        (204, " \n "),
    ]
    actual = by_key(
        remove(make_corpus_df(spark, documents), window, gram, bucket_size),
        "doc_id",
        "text",
    )
    assert {
        doc_id: WORD_PATTERN.findall(text or "") for doc_id, text in actual.items()
    } == brute_force_deduplicate_windows(documents, window)


@parametrize_dedup_functions
def test_handles_edge_case_rows_and_preserves_whitespace(spark, remove):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 200_000)
    documents = [
        (1, passage),
        (1, passage),
        (2, "One\n\ntwo  " + passage.replace(" ", "\t\n") + "\nthree "),
        (3, "short " + passage.split(" ", 1)[1]),
        (4, f"{long_text} {passage}"),
        (5, None),
        (6, passage.upper()),
        (None, passage),
    ]
    assert rows(remove(make_corpus_df(spark, documents), 50)) == [
        (None, "", 50, 50, [{"start": 0, "stop": 50}]),
        (1, passage, 50, 0, []),
        (1, passage, 50, 0, []),
        (2, "One\n\ntwo  three ", 53, 50, [{"start": 2, "stop": 52}]),
        (3, documents[3][1], 50, 0, []),
        (4, f"{long_text} ", 200_050, 50, [{"start": 200_000, "stop": 200_050}]),
        (5, None, 0, 0, []),
        (6, passage.upper(), 50, 0, []),
    ]


@parametrize_dedup_functions
def test_keeps_shared_passage_once_for_different_texts_with_same_id(spark, remove):
    deduplicated_df = remove(
        make_corpus_df(
            spark,
            [(1, f"a {generate_text(1, 60)}"), (1, f"b c {generate_text(1, 60)}")],
        )
    )
    assert rows(deduplicated_df, "n_removed") == [(0,), (60,)]


@parametrize_dedup_functions
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_corpus_df(spark, [])).collect() == []


def test_text_shuffle_is_reused_by_both_joins(spark, sample_folder, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    report_df = queries.repeated_windows(spark, sample_folder)
    assert_tables_equal(
        report_df,
        run_sql(statements.REPEATED_WINDOWS_SQL, sample_folder, documents="documents"),
    )
    assert "ReusedExchange" in get_physical_plan(report_df)


def test_repeated_passages_match_reference_sql(spark, sample_folder):
    expected = run_sql(
        statements.REPEATED_PASSAGES_SQL, sample_folder, documents="documents"
    )
    assert any(expected["n_removed"].to_pylist())
    assert_tables_equal(
        queries.summarize_removals(queries.repeated_passages(spark, sample_folder)),
        expected,
    )

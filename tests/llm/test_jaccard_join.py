"""Tests for the Jaccard similarity join, validated against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np

from ruckmart.llm import queries, statements
from ruckmart.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_components,
)
from ruckmart.llm.shingle_sets import SetBlock, skip_scan
from tests.comparing import assert_tables_equal, by_key, rows
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    generate_text,
    run_sql,
    brute_force_similarity_groups,
)

METRIC_COLUMNS = ("n_shingles", "component_id", "n_links")


def test_skip_scan_matches_brute_force_positional_filter():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 1500)
    entries = np.array(
        sorted(zip(rng.integers(0, 30, 1500), sizes, rng.integers(0, sizes // 5 + 1)))
    )
    actual = {
        pair for pairs in skip_scan(*entries.T, Fraction(4, 5)) for pair in zip(*pairs)
    }
    list_ids, sizes, positions = (column[:, None] for column in entries.T)
    can_meet_threshold = 9 * np.minimum(
        sizes - positions, (sizes - positions).T
    ) >= 4 * (sizes + sizes.T)
    assert actual == set(
        zip(
            *np.nonzero(
                (list_ids == list_ids.T) & (sizes <= sizes.T) & can_meet_threshold
            )
        )
    )


def test_pivot_based_links_match_exact_jaccard_for_random_sets():
    rng = np.random.default_rng(1)
    left_sets, right_sets = (
        [np.unique(rng.integers(0, 12, 15)) for _ in range(count)] for count in (20, 7)
    )
    expected = [
        [5 * len(set(a) & set(b)) >= 3 * len(set(a) | set(b)) for b in right_sets]
        for a in left_sets
    ]
    assert (
        SetBlock.of(left_sets).links(SetBlock.of(right_sets), Fraction(3, 5)).tolist()
        == expected
    )


def test_large_clusters_chains_and_templates_across_small_blocks(spark):
    texts = [
        apply_random_edits(generate_text(1, 150), seed, seed % 4) for seed in range(240)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, seed % 16)}"
        for seed in range(100, 160)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [generate_text(seed, 80) for seed in range(200, 230)]
    documents = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    components_df = jaccard_components(
        make_corpus_df(spark, documents),
        JaccardJoinConfig(block_shingles=6000, list_entries=8),
    )
    assert by_key(
        components_df, "doc_id", *METRIC_COLUMNS
    ) == brute_force_similarity_groups(documents)


def test_custom_shingle_size_and_threshold_with_small_vocabulary(spark):
    documents = [
        (seed, generate_text(seed, seed % 25, vocabulary=3).replace(".", ""))
        for seed in range(150)
    ]
    components_df = jaccard_components(
        make_corpus_df(spark, documents),
        JaccardJoinConfig(3, 0.6, block_shingles=600, list_entries=20),
    )
    assert by_key(
        components_df, "doc_id", *METRIC_COLUMNS
    ) == brute_force_similarity_groups(documents, 3, 60)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(4, 14).split()
    long_text = generate_text(5, 200_000)
    documents = [
        *((1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[3:]))),
        *((4, "Two  WORDS"), (5, "two\nwords"), (6, "É"), (7, "é")),
        *(
            (8, None),
            (9, ""),
            (9, ""),
            (10, long_text),
            (10, long_text),
            (None, apply_random_edits(long_text, 0, 50)),
        ),
        *(
            (11, generate_text(6, 90)),
            (11, generate_text(7, 90)),
            (12, apply_random_edits(generate_text(7, 90), 0, 1)),
            (None, "alone"),
        ),
    ]
    assert rows(jaccard_components(make_corpus_df(spark, documents))) == [
        *((None, 1, None, 0), (None, 199_996, 10, 2)),
        *(
            (1, 10, 1, 1),
            (2, 8, 1, 1),
            (3, 7, 3, 0),
            (4, 1, 4, 1),
            (5, 1, 4, 1),
            (6, 1, 6, 0),
            (7, 1, 7, 0),
        ),
        *(
            (8, 0, 8, 0),
            (9, 0, 9, 0),
            (9, 0, 9, 0),
            (10, 199_996, 10, 2),
            (10, 199_996, 10, 2),
        ),
        *((11, 86, 11, 0), (11, 86, 11, 1), (12, 86, 11, 1)),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    documents_df = make_corpus_df(
        spark,
        [
            (3, generate_text(1, 90)),
            (2, apply_random_edits(generate_text(1, 90), 0, 1)),
            (5, "x"),
            (5, "x"),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows(deduplicated_df, "doc_id", "doc") == [
        (2, "other"),
        (5, "other"),
        (6, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_corpus_df(spark, [])).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark, sample_folder):
    expected = run_sql(
        statements.NEAR_DUPLICATE_GROUPS_SQL, sample_folder, documents="documents"
    )
    assert any(expected["n_links"].to_pylist())
    assert_tables_equal(queries.near_duplicate_groups(spark, sample_folder), expected)

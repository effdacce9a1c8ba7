"""Tests for source mixing: target allocation, min-cost max-flow and document sampling."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ruckmart.llm import queries
from ruckmart.llm.mixing import mixed_documents, plan_mix
from ruckmart.llm.source_flow import STEPS, allocate_capped_targets, allocate_quotas
from tests.comparing import rows
from tests.llm.corpora import get_physical_plan, table


def make_tagged_documents_df(spark, documents):
    return table(
        spark,
        documents,
        doc_id=pa.int64(),
        tags=pa.list_(pa.string()),
        words=pa.int64(),
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    targets = allocate_capped_targets(
        {"a": 3, "b": 2, "c": 1, "d": 0}, {"a": 10, "b": 50, "c": 500, "d": 9}, 120
    )
    assert targets == {"a": 10, "b": 50, "c": 60, "d": 0}


@pytest.mark.parametrize("seed", range(20))
def test_quota_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(1, 3) for pattern in (("a",), ("a", "b"), ("b", "c"))}
    quotas = {source: rng.randint(0, 7) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        usage = Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            usage.update({pattern: amount, source: amount})
        is_feasible = all(usage[node] <= 2 * sizes[node] for node in sizes) and all(
            usage[node] <= quotas[node] for node in quotas
        )
        return (
            is_feasible,
            sum(amounts),
            -sum(
                unit * STEPS // sizes[node]
                for node in sizes
                for unit in range(usage[node])
            ),
        )

    flows = allocate_quotas(sizes, quotas, max_repeats=2)
    best_score = max(
        map(
            score_flow,
            product(
                *(
                    range(min(2 * sizes[pattern], quotas[source]) + 1)
                    for pattern, source in arcs
                )
            ),
        )
    )
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_overlapping_sources_meet_targets_with_balanced_repeats_and_no_document_shuffle(
    spark,
):
    tags = (
        ["web"],
        ["web"],
        ["web", "science"],
        ["science", "books", "science"],
        ["books"],
    )
    documents_df = make_tagged_documents_df(
        spark, [(doc_id, tags[doc_id % 5], 1 + doc_id % 37) for doc_id in range(3000)]
    )

    def build_plan(df, seed=0):
        return plan_mix(
            df,
            F.col("tags"),
            F.col("words"),
            {"web": 1, "science": 3, "books": 1},
            1.2,
            seed=seed,
        )

    plan_df = build_plan(documents_df)
    totals = (
        plan_df.select(F.inline("shares"))
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert len(totals) == 3 and all(
        abs(sampled_words - target) <= 2 * 37 for _, target, sampled_words in totals
    )
    copy_counts = Counter(rows(mixed_documents(plan_df), "doc_id"))
    assert {copy_counts[doc_id,] for doc_id in range(0, 3000, 5)} == {0, 1}
    assert {copy_counts[doc_id,] for doc_id in range(2, 3000, 5)} == {1, 2}
    assert (
        "hashpartitioning" not in get_physical_plan(plan_df)
        and mixed_documents(plan_df).columns == documents_df.columns
    )
    assert (
        Counter(
            rows(mixed_documents(build_plan(documents_df.repartition(5))), "doc_id")
        )
        == copy_counts
    )
    assert (
        Counter(rows(mixed_documents(build_plan(documents_df, seed=1)), "doc_id"))
        != copy_counts
    )


def test_standard_mix_handles_edge_case_rows(spark):
    records = [
        (1, "a b c d", "Z"),
        (1, "a b c d", "Z"),
        (2, None, "Z"),
        (3, "x " * 100_000, "a"),
        (4, "", "empty"),
    ]
    records += [(None, "p q", None)]
    documents_df = table(
        spark, records, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    plan_df = queries.plan_standard_mix(documents_df, whole_documents=False)
    assert rows(plan_df.select("document.doc_id", "size", F.inline("shares"))) == [
        (None, 2, None, 2, 4.0, 4),
        (1, 4, "Z", 8, 16.0, 8),
        (1, 4, "Z", 8, 16.0, 8),
        (2, 0, "Z", 8, 16.0, 0),
        (3, 100_000, "a", 100_000, 149_995.0, 149_995),
        (4, 0, "empty", 0, 0.0, 0),
    ]


def test_documents_without_sources_size_or_weight_are_not_sampled(spark):
    documents_df = make_tagged_documents_df(
        spark,
        [(1, None, 5), (2, [], 5), (3, ["a"], None), (4, ["b"], 5), (5, ["a"], 5)],
    )
    plan_df = plan_mix(documents_df, F.col("tags"), F.col("words"), {"a": 1})
    assert rows(plan_df, "document.doc_id", "taken") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 10),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            make_tagged_documents_df(spark, []), F.col("tags"), F.col("words"), {}
        ).collect()
        == []
    )


def test_sample_sources_meet_target_word_counts(spark, sample_folder):
    mix = queries.source_mix(spark, sample_folder).toPandas()
    source_totals = mix.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    assert (source_totals["size"] == source_totals.source_size).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5

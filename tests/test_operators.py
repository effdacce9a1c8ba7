"""Tests for the generic operators, comparing each with a naive reference implementation."""

import itertools
import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ruckmart.config import Correction
from ruckmart.operators import joins, neighbours
from ruckmart.operators.components import cluster_members
from ruckmart.operators.cooccurrence import frequent_pairs
from ruckmart.operators.neighbours import nearest_neighbours
from ruckmart.operators.ranking import add_rank_counts
from ruckmart.operators.rows import (
    correct_values,
    distinct_rows,
    exclude_rows,
    union_by_name,
)
from ruckmart.operators.sequences import find_runs, with_previous
from ruckmart.operators.similarity import find_fuzzy_matches, find_similar_sets
from tests.brute_force import edit_distance
from tests.comparing import assert_tables_equal, by_key, rows


def test_first_matching_correction_wins(spark):
    people_df = spark.createDataFrame(
        [(1, "x", "t"), (2, "x", "u"), (3, None, "t")],
        "id int, name string, team string",
    )
    corrections = [
        Correction({"name": "x", "team": "t"}, "y"),
        Correction({"name": "x"}, "z"),
    ]
    assert by_key(correct_values(people_df, "name", corrections), "id", "name") == {
        1: "y",
        2: "z",
        3: None,
    }
    assert_tables_equal(correct_values(people_df, "name", []), people_df)


def test_exclude_rows_treats_null_as_possible_match(spark):
    people_df = spark.createDataFrame(
        [("p", "t"), ("p", None), ("p", "u"), ("q", None)], "id string, team string"
    )
    assert rows(exclude_rows(people_df, [{"id": "p", "team": "t"}])) == [
        ("p", "u"),
        ("q", None),
    ]


def test_distinct_rows_detects_differences_in_dropped_columns(spark):
    variants = [
        (1, None, "ab", "c", ["x", None], 0.0),
        (None, 1, "ab", "c", ["x", None], 0.0),
        (1, None, "a", "bc", ["x", None], 0.0),
        (1, None, "ab", "c", [None, "x"], 0.0),
    ]
    duplicates = [variants[0], (*variants[0][:-1], -0.0)]
    schema = "a long, b long, c string, d string, e array<string>, f double"
    wide_df = spark.createDataFrame(variants + duplicates, schema).withColumn(
        "kept", F.lit("k")
    )
    assert rows(distinct_rows(wide_df, "kept")) == [("k",)] * len(variants)


def test_union_by_name_fills_missing_columns(spark):
    dfs = [
        spark.sql("SELECT 1 AS a, 2 AS b"),
        spark.sql("SELECT 3 AS b"),
        spark.sql("SELECT 3 AS b"),
    ]
    assert rows(union_by_name(dfs)) == [(None, 3), (None, 3), (1, 2)]


def test_null_safe_join_is_opt_in(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    right = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert rows(joins.lookup(left, right, ["key"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert rows(joins.lookup(left, right, ["key"], nulls_match=True)) == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]
    assert rows(joins.keep_matching(left, right, ["key"])) == [("a",)]
    assert rows(joins.anti_join(left, right, ["key"])) == [(None,), ("b",)]
    assert rows(joins.flag_matching(left, right, ["key"], "found")) == [
        (None, False),
        ("a", True),
        ("b", False),
    ]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_keep_matching_for_grouping_preserves_semi_join_semantics(spark, nulls_match):
    left = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'a'), (2, NULL), (3, 'b') AS t(value, key)"
    )
    right = spark.sql(
        "SELECT * FROM VALUES ('a', 1), ('a', 2), (NULL, 3) AS t(code, value)"
    )
    matched_df = joins.keep_matching(
        left, right, {"key": "code"}, nulls_match=nulls_match, for_grouping=True
    )
    assert rows(matched_df) == [(1, "a"), (1, "a"), (2, None)][: 2 + nulls_match]


def test_ahead_count_equals_rank_minus_one(spark):
    rng = random.Random(1)
    values = [
        -1e9,
        -2.5,
        -0.001,
        -0.0,
        0.0,
        0.001,
        0.002,
        1.0,
        1.001,
        7.0,
        1e300,
        math.inf,
    ]
    data = [
        (n, rng.choice(["a", "b", None]), rng.choice(values), rng.randrange(3))
        for n in range(400)
    ]
    df = spark.createDataFrame(data, "id int, key string, x double, y int")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        (F.rank().over(window.orderBy("x", "y")) - 1).cast("long").alias("ahead"),
        F.count("*").over(window).alias("group_size"),
    )
    assert_tables_equal(
        add_rank_counts(df, ["key"], [F.col("x"), F.col("y")]), expected_df
    )


@pytest.fixture
def sequences(spark):
    """Return a dense and a sparse group, so fixed-width buckets range from empty to many rows."""
    rng = random.Random(2)
    data = [
        ("dense" if rng.random() < 0.85 else "sparse", n, rng.choice("WWWWL"))
        for n in range(500)
    ]
    return spark.createDataFrame(data, "key string, n int, value string")


@pytest.mark.parametrize("stretch_length", [1, 4, 13, 1000])
def test_lookback_crosses_bucket_boundaries(sequences, stretch_length):
    actual_df = with_previous(
        sequences, ["key"], ["n"], F.floor(F.col("n") / stretch_length), ["n"], 3
    )
    expected_col = F.collect_list("n").over(
        Window.partitionBy("key").orderBy("n").rowsBetween(-3, -1)
    )
    assert_tables_equal(
        actual_df.select("n", F.col("previous.n").alias("seen")),
        sequences.select("n", expected_col.alias("seen")),
    )


@pytest.mark.parametrize("stretch_length", [None, 1, 4, 13])
def test_runs_cross_bucket_boundaries(sequences, stretch_length):
    expected = []
    for (key, value), run_rows in itertools.groupby(
        rows(sequences), lambda row: (row[0], row[2])
    ):
        positions = [n for _, n, _ in run_rows]
        expected.append((key, positions[0], value, len(positions)))
    bucket = F.floor(F.col("n") / stretch_length) if stretch_length else None
    assert (
        rows(
            find_runs(sequences, ["key"], ["n"], "value", bucket),
            "key",
            "start.n",
            "value",
            "length",
        )
        == expected
    )


def test_clustering_handles_long_chains_and_large_groups(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [
        (member, f"link {index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "crowd") for member in range(1000, 1500)] + [
        (1, None),
        (2, None),
        (3, "alone"),
    ]
    memberships_df = spark.createDataFrame(edges, "id int, name string")
    clusters_df = cluster_members(
        memberships_df.select("id").distinct(), memberships_df, "id", ["name"]
    )
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys(range(1000, 1500), 1000)
        | {1: 1, 2: 2, 3: 3}
    )
    assert by_key(clusters_df, "id", "cluster") == expected


def test_fuzzy_matching_finds_all_pairs(spark):
    rng, alphabet = random.Random(4), "ab é🏉"

    def misspell(word):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index]
                + rng.choice(["", *alphabet])
                + word[index + rng.randrange(2) :]
            )
        return word

    targets = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(12), *range(37, 45), 90] * 3
    }
    probes = {misspell(target) for target in sorted(targets) * 4}
    expected = [
        (probe, target, distance)
        for probe, target in itertools.product(sorted(probes), sorted(targets))
        if abs(len(probe) - len(target)) <= 2
        and (distance := edit_distance(probe, target)) <= 2
    ]
    actual_df = find_fuzzy_matches(
        spark.createDataFrame([(word,) for word in probes], "probe string"),
        spark.createDataFrame([(word,) for word in targets], "target string"),
    )
    assert rows(actual_df) == expected


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    sets = {
        n: {0, *(n // 6 * 5 + rng.randrange(12) for _ in range(rng.randrange(15)))}
        for n in range(120)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in itertools.combinations(sets, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    memberships_df = spark.createDataFrame(
        [(n, member) for n in sets for member in sets[n]], "set int, member int"
    )
    assert rows(find_similar_sets(memberships_df, threshold)) == expected


@pytest.mark.parametrize("small_group", [0, 8, 100])
def test_frequent_pairs_are_independent_of_small_group_threshold(spark, small_group):
    rng = random.Random(6)
    groups = [
        (n, rng.sample(range(30), rng.choice([1, 5, 8, 9, 20])), rng.choice([None, n]))
        for n in range(30)
    ]
    values_by_pair = defaultdict(list)
    for _, members, value in groups:
        for pair in itertools.combinations_with_replacement(sorted(members), 2):
            values_by_pair[pair].append(value)

    def mean(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) / len(non_null) if non_null else None

    expected = [
        (
            a,
            b,
            len(values),
            mean(values),
            len(values_by_pair[a, a]),
            len(values_by_pair[b, b]),
        )
        for (a, b), values in sorted(values_by_pair.items())
        if a < b and len(values) >= 4
    ]
    df = spark.createDataFrame(groups, "group int, members array<int>, value int")
    assert expected and rows(frequent_pairs(df, 4, small_group)) == expected


@pytest.mark.parametrize(("count", "cell_size"), [(3, 1024), (600, 16), (600, 1024)])
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(
    spark, count, cell_size
):
    points = np.random.default_rng(7).normal(size=(count, 3))
    points[: count // 3] = points[0]
    points[count // 3 : 9 * count // 10, 0] = 9.0
    points[-1] *= 1000
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points.tolist())], ["id", "x", "y", "z"]
    )
    actual = rows(nearest_neighbours(df, "id", ["x", "y", "z"], 5, cell_size))

    distance_matrix = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distance_matrix, np.inf)
    k = min(5, count - 1)
    assert [(n, rank) for n, rank, _, _ in actual] == list(
        itertools.product(range(count), range(1, k + 1))
    )
    assert len({(n, neighbour) for n, _, neighbour, _ in actual}) == len(actual)
    assert [distance for *_, distance in actual] == pytest.approx(
        [distance_matrix[n, neighbour] for n, _, neighbour, _ in actual]
    )
    assert [distance for *_, distance in actual] == pytest.approx(
        np.sort(distance_matrix)[:, :k].ravel().tolist()
    )


@pytest.mark.parametrize("offset", [0, 1e9])
def test_large_cell_search_is_exact_without_all_pairs_comparison(offset):
    points = np.random.default_rng(3).normal(size=(8000, 3))
    axes = ["x", "y", "z"]
    points[::2] += offset
    sites = pa.table(
        {
            "site": range(8000),
            **dict(zip(axes, points.T)),
            "radius": np.full(8000, np.inf),
        }
    )
    tracemalloc.start()
    actual = neighbours._search_cell(
        neighbours._tighten_radii(sites, axes, 6), sites, axes, 6
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50_000_000

    expected = np.sort(np.linalg.norm(points[:200, None] - points, axis=2))[
        :, :6
    ].ravel()
    assert actual.num_rows == 6 * 8000 and actual["distance"].to_numpy()[
        : len(expected)
    ] == pytest.approx(expected)
    assert neighbours._search_cell(sites[:200], sites, axes, 6)[
        "distance"
    ].to_numpy() == pytest.approx(expected)

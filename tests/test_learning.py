"""Tests that compare ratings with reference calculations and evaluate fitted models on holdout data."""

import itertools
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ruckmart.catalog import QUERIES
from ruckmart.learning import predictions, profiles, queries
from ruckmart.learning.ratings import adjusted_ratings, elo_ratings
from ruckmart.plans.models import Models
from ruckmart.schemas import INPUT_TABLES
from ruckmart.statements import statement, inline_dependencies
from tests.building import write_source_files, match, side
from tests.comparing import assert_tables_equal, rows, run_sql

parametrize_input_folders = pytest.mark.parametrize(
    "tables", ["sample_folder", "scrambled_folder"]
)


def select(sql, folder):
    return run_sql(inline_dependencies(sql), folder).to_pandas()


@parametrize_input_folders
def test_monthly_elo_ratings_match_python_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    results = sorted(
        run_sql(statement("club_results"), folder).to_pylist(),
        key=lambda row: row["match_day"],
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, month_results in itertools.groupby(
        results, lambda row: row["match_day"].replace(day=1)
    ):
        residuals = defaultdict(list)
        for row in month_results:
            expected_score = 1 / (
                1
                + 10 ** ((ratings[row["opponent_id"]] - ratings[row["team_id"]]) / 400)
            )
            residuals[row["team_id"]].append(
                "LDW".index(row["result"]) / 2 - expected_score
            )
        for club, values in residuals.items():
            ratings[club] += 20 * sum(values)
            expected.append(
                (club, month, len(values), pytest.approx(ratings[club], abs=1e-9))
            )
    assert rows(queries.elo_ratings(spark, folder)) == sorted(expected)


def test_elo_supports_earliest_calendar_month(models):
    pipeline = models(
        match_details=[match("m1")],
        match_registry=[{"match_id": "m1", "date": "0001-01-31"}],
    )
    first_month = date(1, 1, 1)
    assert rows(elo_ratings(pipeline.completed_sides)) == [
        ("a", first_month, 1, 1510),
        ("b", first_month, 1, 1490),
    ]


@parametrize_input_folders
def test_adjusted_ratings_match_linear_system_solution(spark, request, tables):
    folder = request.getfixturevalue(tables)
    results = run_sql(statement("club_results"), folder).to_pylist()
    clubs = sorted({row["team_id"] for row in results})
    matchup_counts = np.zeros((len(clubs), len(clubs)))
    margins = np.zeros(len(clubs))
    for row in results:
        matchup_counts[
            clubs.index(row["team_id"]), clubs.index(row["opponent_id"])
        ] += 1
        margins[clubs.index(row["team_id"])] += (
            row["team_score"] - row["opponent_score"]
        )
    matches_played = matchup_counts.sum(axis=1)
    strengths = np.linalg.solve(np.diag(matches_played + 5) - matchup_counts, margins)

    actual = rows(queries.adjusted_ratings(spark, folder))
    assert [row[0] for row in actual] == clubs
    expected = np.column_stack(
        [
            matches_played,
            margins,
            100 + strengths,
            100 + matchup_counts @ strengths / matches_played,
        ]
    )
    assert np.array([row[1:] for row in actual]) == pytest.approx(expected, abs=1e-7)


@parametrize_input_folders
def test_similar_players_are_exact_nearest_neighbours(spark, request, tables):
    folder = request.getfixturevalue(tables)
    measures = profiles.PLAYER_PROFILE_MEASURES
    means = select(
        f"""SELECT player_id, avg(COLUMNS({list(measures)})) FROM distinct_player_rows
        WHERE player_id <> '00000000' AND {" + ".join(measures)} IS NOT NULL
        GROUP BY player_id HAVING count(*) >= 5 ORDER BY player_id""",
        folder,
    ).set_index("player_id")
    scaled = means / means.std(ddof=0)
    nearest_distances = [
        np.sort(np.linalg.norm(scaled.to_numpy() - point, axis=1))[1:6]
        for point in scaled.to_numpy()
    ]

    actual = (
        queries.similar_players(spark, folder)
        .toPandas()
        .sort_values(["player_id", "place"])
    )
    assert list(actual.player_id) == list(means.index.repeat(5))
    assert np.allclose(actual.distance, np.concatenate(nearest_distances))
    differences = (
        scaled.loc[actual.player_id].to_numpy()
        - scaled.loc[actual.neighbour_id].to_numpy()
    )
    assert np.allclose(actual.distance, np.linalg.norm(differences, axis=1))


def test_outlier_scores_are_squared_mahalanobis_distances(spark, sample_folder):
    columns = ", ".join(profiles.OUTLIER_MEASURES)
    stats = select(
        f"SELECT match_id, team_id, {columns} FROM current_team_stats", sample_folder
    )
    features = stats.dropna().set_index(["match_id", "team_id"]).sort_index()
    deviations = (features - features.mean()).to_numpy()
    scores = np.einsum(
        "ij,jk,ik->i", deviations, np.linalg.inv(features.cov()), deviations
    )
    assert rows(queries.unusual_team_rows(spark, sample_folder)) == [
        (*key, pytest.approx(score, rel=1e-9), score > 22.46)
        for key, score in zip(features.index, scores)
    ]


@pytest.mark.parametrize(
    ("count", "kicks"), [(6, "kicks"), (40, "7"), (40, "carries + 2 * passes")]
)
def test_flags_no_outliers_when_covariance_is_singular(models, count, kicks):
    features = np.random.default_rng(1).integers(100, size=(count, 6)).tolist()
    stats = [
        side(f"m{n}", "A", **dict(zip(profiles.OUTLIER_MEASURES, row)))
        for n, row in enumerate(features)
    ]
    scored_df = profiles.unusual_team_rows(
        models(team_stats=stats).current_team_stats.withColumn("kicks", F.expr(kicks))
    )
    assert rows(scored_df, "score", "is_unusual") == [(None, False)] * count


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize("seed", range(3))
def test_style_clusters_are_close_to_brute_force_optimum(models, seed):
    means = np.random.default_rng(seed).integers(100, size=(8, 4))
    means[1] = means[0]
    stats = [
        side(f"m{game}", str(team), **dict(zip(profiles.STYLE_MEASURES, row)))
        for team, row in enumerate(means.tolist())
        for game in range(5)
    ]
    actual = rows(
        profiles.team_style_clusters(
            models(team_stats=[*stats, side("m1", "sparse")]).current_team_stats
        )
    )
    assert [row[1:6] for row in actual] == [(5, *row) for row in means.tolist()]

    points = means / means.std(axis=0)
    labels = np.array([row[-1] for row in actual])
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array((0, 0, *assignment)))
        for assignment in itertools.product(range(4), repeat=6)
    )
    assert (
        set(labels) == {0, 1, 2, 3}
        and within_cluster_sum_of_squares(points, labels) <= 1.1 * min_wcss
    )


@pytest.mark.parametrize("factor", [10, 50])
def test_style_clusters_isolate_three_extreme_outliers_among_300_teams(spark, factor):
    means = np.random.default_rng(factor).normal(100, 10, size=(300, 4)).round()
    means[range(3), range(3)] *= factor
    stats = [(f"{team:03}", *row) for team, row in enumerate(means.tolist())] * 5
    clusters_df = profiles.team_style_clusters(
        spark.createDataFrame(stats, ["team_id", *profiles.STYLE_MEASURES])
    )
    points = means / means.std(axis=0)
    labels = np.array([row[-1] for row in rows(clusters_df)])
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= 1.01 * within_cluster_sum_of_squares(points, np.minimum(range(300), 3))


def test_forecasts_and_ratings_handle_infinite_scores(models):
    scores = [(math.inf, 0), (3, 9), (20, 0), (math.inf, math.inf), (7, 5)]
    results_df = models(
        match_details=[
            match(f"m{day}", scores=score) for day, score in enumerate(scores, 1)
        ],
        match_registry=[
            {"match_id": f"m{day}", "date": f"2025-10-0{day}"} for day in range(1, 6)
        ],
    ).compute_once("completed_sides")
    [(probability,)] = rows(
        predictions.predict_home_wins(results_df, date(2025, 10, 5)), "probability"
    )
    assert 0 < probability < 1
    assert rows(adjusted_ratings(results_df), "margin_sum", "rating")[1] == (
        16,
        pytest.approx(100 + 16 / 15),
    )


def test_home_win_forecasts_beat_the_base_rate(spark, sample_folder):
    examples = select(
        """SELECT match_day < '2026-03-01' AS seen, result = 'W' AS won
        FROM club_results WHERE result <> 'D' AND is_home""",
        sample_folder,
    )
    predicted = queries.predict_home_wins(spark, sample_folder).toPandas()
    assert (
        len(predicted) == (~examples.seen).sum()
        and predicted.probability.between(0, 1).all()
    )
    base_rate = examples.won[examples.seen].mean()
    assert ((predicted.probability - predicted.home_won) ** 2).mean() <= 0.93 * (
        (base_rate - predicted.home_won) ** 2
    ).mean()


def test_forecasts_do_not_leak_same_day_or_future_results(spark, sample_folder):
    results_df = Models.from_folder(spark, sample_folder).compute_once(
        "completed_sides"
    )
    cutoff, day = date(2026, 3, 1), date(2026, 4, 4)
    perturbed_df = results_df.withColumn(
        "team_score",
        F.expr(f"team_score + if(match_day >= '{day}' AND result = 'W', 50, 0)"),
    )
    original_df, rerun_df = (
        predictions.predict_home_wins(df, cutoff).where(F.col("match_day") == day)
        for df in (results_df, perturbed_df)
    )
    assert not original_df.isEmpty()
    assert_tables_equal(rerun_df, original_df)


def test_expected_tries_beat_the_mean_baseline(spark, sample_folder):
    training_filter = "tries IS NOT NULL AND landed_at < '2026-08-01'"
    stats = select(
        f"SELECT tries, {training_filter} AS seen FROM current_team_stats",
        sample_folder,
    )
    predicted = queries.expected_tries(spark, sample_folder).toPandas()
    assert (
        len(predicted) == (~stats.seen).sum()
        and predicted.expected.between(0, 100).all()
    )
    training_mean = stats.tries[stats.seen].mean()
    assert ((predicted.expected - predicted.tries) ** 2).mean() <= 0.5 * (
        (training_mean - predicted.tries) ** 2
    ).mean()


def test_position_group_predictions_meet_accuracy_threshold(spark, sample_folder):
    holdout = select(
        """SELECT player_id FROM distinct_player_rows LEFT JOIN ref_position USING (position)
        WHERE player_id <> '00000000' AND (position_group <> 'Unknown' AND game_date < 20260801) IS NOT TRUE""",
        sample_folder,
    )
    predicted = queries.infer_position_group(spark, sample_folder).toPandas()
    assert (
        sorted(predicted.player_id) == sorted(holdout.player_id)
        and predicted.predicted_group.notna().all()
    )
    labelled = predicted.dropna()
    assert (labelled.predicted_group == labelled.position_group).mean() >= 0.8


@pytest.mark.parametrize(
    ("name", "is_valid"),
    [
        ("predict_home_wins", "probability BETWEEN 0 AND 1"),
        ("expected_tries", "expected BETWEEN 0 AND 100"),
        (
            "infer_position_group",
            "predicted_group IN ('Front Row', 'Second Row', 'Wings')",
        ),
    ],
)
def test_edge_case_rows_get_valid_predictions(spark, scrambled_folder, name, is_valid):
    assert rows(
        QUERIES[name](spark, scrambled_folder).selectExpr(is_valid).distinct()
    ) == [(True,)]


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == queries.__name__],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert (
        rows(
            QUERIES[name](
                spark, write_source_files(tmp_path, dict.fromkeys(INPUT_TABLES, ()))
            )
        )
        == []
    )

"""Tests that each data quality check passes on valid rows and detects injected violations."""

import pytest
from pyspark.sql import functions as F

from ruckmart.config import Settings
from ruckmart.quality import checks, player_feed
from ruckmart.quality.match_rules import audit_points, write_rule_evidence
from ruckmart.quality.report import run_and_store_checks
from ruckmart.quality.suites import checks_by_layer
from ruckmart.schemas import TEAM_MEASURES
from tests.building import make_appearance, match
from tests.comparing import assert_tables_equal, by_key, rows

DECLARED_CHECKS = (
    checks.not_null("child", "colour")
    + checks.unique("child", "id")
    + checks.unique_combination("child", "id", "colour", severity=checks.WARN)
    + checks.accepted("child", "colour", values=["red", "blue"])
    + checks.relationship("child", "id", parent=("parent", "id"))
)


@pytest.fixture
def relations(spark):
    parent_df = spark.createDataFrame([(1,), (1,), (2,), (8,), (None,)], "id long")
    return lambda *child_rows: {
        "parent": parent_df,
        "child": spark.createDataFrame(list(child_rows), "id long, colour string"),
    }


def test_valid_rows_pass_all_check_types(relations):
    results_df = checks.run_checks(
        DECLARED_CHECKS, relations((1, "red"), (2, "red"), (None, "blue"))
    )
    assert rows(results_df, "failures", "status") == [(0, "pass")] * 5


def test_each_check_type_detects_violations(relations):
    invalid_tables = relations(
        (1, "Red"), (2, "Red"), (3, "red"), (3, "blue"), (None, None), (None, None)
    )
    assert by_key(
        checks.find_violations(DECLARED_CHECKS, invalid_tables),
        "kind",
        "key",
        "row_count",
    ) == {
        "not_null": ([None, None], 2),
        "unique": (["3"], 2),
        "combination": ([None, None], 2),
        "accepted": (["Red"], 2),
        "relationship": (["3"], 2),
    }
    assert by_key(
        checks.run_checks(DECLARED_CHECKS, invalid_tables), "kind", "failures", "status"
    ) == {
        "not_null": (2, "error"),
        "unique": (1, "error"),
        "combination": (1, "warn"),
        "accepted": (1, "error"),
        "relationship": (2, "error"),
    }


def test_declared_checks_are_unique():
    layers = checks_by_layer(Settings())
    assert [len(layer) for layer in layers.values()] == [34, 11, 19, 25, 5]
    assert (
        len(
            {
                tuple(check.labels.values())
                for layer in layers.values()
                for check in layer
            }
        )
        == 94
    )


def test_points_audit_detects_each_violation_type(spark):
    winner, loser = (4, 1, 0, 5), (0, 0, 1, 1)
    cases = {
        "sound": (winner, loser),
        "row lost": (winner,),
        "exchanged": (loser, winner),
        "both won": (winner, winner),
        "winner consoled": ((4, 0, 1, 5), loser),
        "wrong total": (winner, (0, 0, 1, 2)),
        "blank": ((None, 0, 0, None), (None, 0, 1, None)),
    }
    points_df = spark.createDataFrame(
        [
            (name, team, *row)
            for name, pair in cases.items()
            for team, row in zip("ab", pair)
        ],
        [
            "match_id",
            "team_id",
            "match_points",
            "try_bonus_point",
            "losing_bonus_point",
            "total_points",
        ],
    )
    scores_df = points_df.selectExpr(
        "match_id",
        "team_id",
        "if(team_id = 'a', 20, 15) AS team_score",
        "if(team_id = 'a', 15, 20) AS opponent_score",
    )
    assert rows(audit_points(points_df, scores_df)) == [
        ("bonus_valid", "winner consoled", 1),
        ("bonus_valid", "wrong total", 1),
        ("follows_scores", "both won", 1),
        ("follows_scores", "exchanged", 2),
        ("pair_sum", "both won", 8),
        ("two_teams", "row lost", 1),
    ]


def test_warnings_alone_do_not_fail_a_run(models, warehouse):
    pipeline = models(
        match_details=[match("m1", scores=(None, None))],
        player_stats=[make_appearance("p")] * 2,
    )
    report = run_and_store_checks(pipeline, warehouse)
    assert not report.failed()
    assert rows(warehouse["check_results"].groupBy("status").count()) == [
        ("pass", 92),
        ("warn", 2),
    ]


def test_running_checks_does_not_prune_columns_from_later_build(models, warehouse):
    pipeline = models(match_details=[match("m1")])
    run_and_store_checks(pipeline, warehouse)
    assert set(TEAM_MEASURES) < set(pipeline.fact_team_match.columns)


def test_error_fails_run_and_stores_violations(models, warehouse):
    pipeline = models(
        match_details=[match("m1")],
        ref_match_home_team_override=[{"match_id": "m1", "team_id": "c"}],
    )
    assert run_and_store_checks(pipeline, warehouse).failed()
    values = ["m1", '{"team_id":"a","is_home":"N"}', '{"team_id":"b","is_home":"N"}']
    assert rows(warehouse["check_violations"]) == [
        ("team_match_stats", "one_home", "match_id", values, 2)
    ]


def test_union_of_clean_and_quarantined_rows_equals_input(models, warehouse):
    invalid_row = make_appearance(
        "bad", "nowhere", name=None, team_id=None, position="Hook", game_date=20260230
    )
    pipeline = models(
        match_registry=[{"match_id": "m1", "date": None}],
        player_stats=[
            make_appearance("good", name="", position=None, weight_kg=float("nan")),
            invalid_row,
            invalid_row,
        ],
    )
    validated_df = player_feed.with_rejection_reasons(
        pipeline["player_stats"], pipeline["match_registry"], pipeline["ref_position"]
    )
    quarantined_df = player_feed.quarantine(validated_df, warehouse)
    assert (
        rows(quarantined_df, "reasons")
        == [("bad_date,no_name,no_team,unknown_match,unknown_position",)] * 2
    )
    assert_tables_equal(
        warehouse["player_stats_clean"].union(quarantined_df.drop("reasons")),
        pipeline["player_stats"],
    )


def test_profile_treats_nan_as_missing_and_signed_zeros_as_equal(spark):
    values = [(0.0, "", None), (-0.0, "🏉é", None), (float("nan"), None, None)]
    df = spark.createDataFrame(values, "x double, s string, n long")
    assert rows(player_feed.profile_columns(df)) == [
        ("n", 3, 0, 0, 0, None),
        ("s", 1, 2, 2, 1, 2),
        ("x", 1, 2, 1, 2, None),
    ]
    assert rows(player_feed.profile_columns(df.limit(0))) == [
        (name, 0, 0, 0, 0, None) for name in "nsx"
    ]


def test_evidence_includes_both_teams_for_match_rules_and_only_violations_for_row_rules(
    models, warehouse
):
    pipeline = models(
        match_details=[match("m1"), match("m2", "?", "?", (3, 0))]
    ).for_checking()
    stats_df = pipeline.team_match_stats
    scores_df = pipeline.team_match_scores
    points_df = pipeline.team_match_points
    invalid_points_df = points_df.withColumn("match_points", F.lit(4).cast("long"))
    assert rows(
        write_rule_evidence(stats_df, scores_df, invalid_points_df, warehouse)
    ) == [
        ("bonus_valid", "m1", 1, 1, "b", "N", 10, 20, 4, 0, 0, 0),
        ("follows_scores", "m1", 1, 1, "b", "N", 10, 20, 4, 0, 0, 0),
        *[("one_home", "m2", 0, 2, None, "N", *[None] * 6)] * 2,
        ("pair_sum", "m1", 8, 2, "a", "Y", 20, 10, 4, 0, 0, 4),
        ("pair_sum", "m1", 8, 2, "b", "N", 10, 20, 4, 0, 0, 0),
    ]
    write_rule_evidence(
        stats_df.where("match_id = 'm1'"), scores_df, points_df, warehouse
    )
    assert warehouse["match_rule_evidence"].isEmpty()

"""Tests for reports: hand-computed cases, plus approximations and generated text with no SQL equivalent."""

import bisect
from datetime import date

import pytest

from ruckmart.analytics import form, queries, scouting, standings
from ruckmart.statements import inline_dependencies
from tests.building import make_appearance, match, side
from tests.comparing import by_key, rows, run_sql


def test_standings_rank_tied_clubs_equally_and_exclude_playoffs(models):
    match_days = {"m1": 4, "m2": 4, "final": 11}
    pipeline = models(
        match_details=[
            match("m1"),
            match("m2", "C", "D", (30, 20)),
            match("final", "A", "C"),
        ],
        match_registry=[
            {"match_id": match_id, "date": f"2025-10-{day:02}"}
            for match_id, day in match_days.items()
        ],
        team_stats=[side("m2", "D", tries=4)],
        ref_rounds=[
            {"round_id": round_id, "competition": "League", "round_type": round_type}
            | dict.fromkeys(("start_date", "end_date"), date(2025, 10, day))
            for round_id, (round_type, day) in enumerate(
                [("normal", 3), ("normal", 4), ("normal", 4), ("final", 11)]
            )
        ],
    )
    league_df = standings.league_table(pipeline.club_results, pipeline["ref_rounds"])
    assert by_key(league_df, "team_id", "played", "league_points", "standing") == {
        "a": (1, 4, 1),
        "c": (1, 4, 1),
        "d": (1, 1, 3),
        "b": (1, 0, 4),
    }
    by_round_df = standings.standings_by_round(
        pipeline.club_results, pipeline["ref_rounds"]
    ).where("team_id = 'd'")
    assert rows(by_round_df, "round_id", "league_points", "standing") == [
        (0, 0, 1),
        (1, 1, 3),
        (2, 1, 3),
    ]


def test_form_and_streaks_skip_matches_without_a_result(models):
    scores = {"W": (20, 0), "D": (9, 9), "L": (0, 20), "-": (None, None)}
    outcomes = "WW-DWWLL"
    pipeline = models(
        match_details=[
            match(f"m{n}", scores=scores[outcome]) for n, outcome in enumerate(outcomes)
        ],
        match_registry=[
            {"match_id": f"m{n}", "date": f"2025-10-1{n}"} for n in range(len(outcomes))
        ],
    )
    pre_match_form = by_key(
        form.team_form(pipeline.completed_sides).where("team_id = 'a'"),
        "match_id",
        "form",
        "recent_points",
    )
    assert (pre_match_form["m0"], pre_match_form["m3"], pre_match_form["m7"]) == (
        ("", 0),
        ("WW", 8),
        ("WDWWL", 14),
    )
    assert rows(form.result_streaks(pipeline.completed_sides)) == [
        ("a", 2, date(2025, 10, 10), 5, 2, "L", 2),
        ("b", 2, date(2025, 10, 16), 2, 2, "W", 2),
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "scrambled_folder"])
def test_approx_distinct_players_is_within_tolerance(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT coalesce(competition_id, 'unknown'), (year(match_day) - (month(match_day) < 8)::INT)::TEXT,
            count(*), count(DISTINCT player_id)
        FROM dated_player_stats WHERE match_day IS NOT NULL GROUP BY CUBE (1, 2)"""
    expected = sorted(
        (
            competition or "*",
            season or "*",
            row_count,
            pytest.approx(player_count, rel=0.03, abs=1),
        )
        for competition, season, row_count, player_count in rows(
            run_sql(inline_dependencies(exact_sql), source_dir)
        )
    )
    assert rows(queries.approx_distinct_players(spark, source_dir)) == expected


@pytest.mark.parametrize("tables", ["sample_folder", "scrambled_folder"])
def test_benchmark_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    exact_sql = """
        SELECT position, measure, list(value ORDER BY value) AS observed
        FROM stg_player_stats
        UNPIVOT (value FOR measure IN (carries, metres_carried, passes, tackles_made, carries_per_minute))
        WHERE position IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    groups = run_sql(inline_dependencies(exact_sql), source_dir).to_pylist()
    actual = rows(queries.approx_position_benchmarks(spark, source_dir))
    for (position, measure, count, *estimates), group in zip(
        actual, groups, strict=True
    ):
        values = group["observed"]
        assert (position, measure, count) == (
            group["position"],
            group["measure"],
            len(values),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert estimate in values
            lower_rank = bisect.bisect_left(values, estimate)
            upper_rank = bisect.bisect_right(values, estimate)
            assert lower_rank / count - 0.002 <= quantile <= upper_rank / count + 0.002


def test_scouting_report_text_matches_mart_data(models):
    scores = {"m1": (20, 10), "m2": (25, 10), "m3": (15, 40)}
    pipeline = models(
        match_details=[
            match(match_id, scores=score) for match_id, score in scores.items()
        ],
        team_stats=[
            side(match_id, club, line_breaks=stat_value, tackles_missed=3 * stat_value)
            for match_id in scores
            for club, stat_value in (("A", 9), ("B", 3))
        ],
        player_stats=[
            make_appearance("p1", name="Ana Roy", points=12),
            make_appearance("p2", points=3),
        ],
        ref_stadium=[
            {
                "stadium_id": "s",
                "club_name": "A Town",
                "stadium_name": "Mill Lane",
                "venue_type": "Primary Home",
            }
        ],
    )
    reports = by_key(scouting.scouting_reports(pipeline), "team_id", "report")
    assert reports["a"] == (
        "Scouting report on A Town. They play at Mill Lane. "
        "Their record is played 3, won 2, drawn 0, lost 1, scoring 20.0 and conceding 20.0 points a match. "
        "At home they have won 2 of 3. Their latest results, oldest first, read WWL. "
        "Their main strength is in line breaks: 9.0 a match against a typical 6.0. "
        "The weakness to target is in missed tackles: 27.0 a match against a typical 18.0. "
        "Ana Roy (front row) leads in points with 12."
    )
    assert (
        reports["c"]
        == "Scouting report on C Town. They have no completed match on record."
    )


def test_every_club_gets_one_report(spark, scrambled, scrambled_folder):
    reports = by_key(
        queries.scouting_reports(spark, scrambled_folder), "team_id", "report"
    )
    active_team_ids = run_sql(
        inline_dependencies("SELECT team_id FROM team_match_stats"), scrambled_folder
    )[0].drop_null()
    assert reports.keys() == {club["team_id"] for club in scrambled["ref_team"]} | set(
        active_team_ids.to_pylist()
    )
    assert not any("null" in report or "NaN" in report for report in reports.values())


def test_report_falls_back_to_slug_for_club_missing_from_ref_team(models):
    pipeline = models(
        match_details=[match("m1")], ref_team=[{"team_id": "a", "team_name": "A Town"}]
    )
    reports = by_key(scouting.scouting_reports(pipeline), "team_id", "report")
    assert reports.keys() == {"a", "b"} and reports["b"].startswith(
        "Scouting report on b. Their record is played 1"
    )

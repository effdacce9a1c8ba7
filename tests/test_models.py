"""Tests for data corrections and marts against manually calculated expected results."""

from datetime import date, datetime

from ruckmart.config import Calendar, ScoringRules, SeasonScope, Settings
from ruckmart.plans import competitions, fixtures, players, scope
from tests.building import LEAGUE_ID, make_appearance, timestamp_at_hour, match, side
from tests.comparing import assert_tables_equal, by_key, rows


def test_staging_keeps_latest_record_and_uses_registry_date(models):
    pipeline = models(
        match_details=[
            match("m1", scores=(0, 0), landed_at=timestamp_at_hour(-50)),
            match("m1", scores=(float("nan"), 10), date="1999-01-01"),
            match("m1", scores=(9, 9), file_row=1),
            match("undated"),
            match("unregistered"),
        ],
        match_registry=[
            {"match_id": "m1", "date": "20251005"},
            {"match_id": "undated", "date": "soon"},
        ],
    )
    staged_rows = rows(
        pipeline.stg_match_details, "match_id", "date", "home_score", "away_score"
    )
    assert staged_rows == [("m1", datetime(2025, 10, 5), None, 10)]
    assert rows(pipeline.unusable_registry_dates, "match_id") == [("undated",)]


def test_drops_unlabelled_duplicate_only_when_labelled_match_exists(models):
    details = [
        match("labelled"),
        match("copy", "B", "A", (1, 2), competition_id=None),
        match("twin_1", "C", "D", competition_id=None),
        match("twin_2", "D", "C", competition_id=None),
    ]
    staged_df = models(match_details=details).stg_match_details
    assert rows(staged_df, "match_id") == [("labelled",), ("twin_1",), ("twin_2",)]


def test_season_scope_assigns_each_inclusion_and_exclusion_reason(models):
    match_dates = {
        "labelled": "2026-07-01",
        "twin_of_labelled": "2026-07-01",
        "rescued": "2025-08-01",
        "not_members": "2025-08-01",
        "other_competition": "2025-08-01",
        "no_details": "2025-08-01",
        "outside_window": "2026-07-01 00:00:01",
        "bad_date": "2026-02-30",
    }
    pipeline = models(
        match_registry=[
            {"match_id": match_id, "date": day} for match_id, day in match_dates.items()
        ],
        match_details=[
            match("labelled"),
            match("twin_of_labelled", "B", "A", competition_id=None),
            match("rescued", competition_id=None, competition="Friendly"),
            match("not_members", "A", "C", competition_id=None),
            match("other_competition", competition_id="cup"),
            match("outside_window"),
            match("bad_date"),
        ],
    )
    inputs = (
        pipeline["match_registry"],
        pipeline["match_details"],
        pipeline["ref_team"],
        SeasonScope(),
    )
    assert by_key(scope.scope_decisions(*inputs), "match_id", "decision") == {
        reason: reason for reason in match_dates
    }
    assert rows(
        scope.season_matches(*inputs),
        "match_id",
        "competition_id",
        "competition",
        "rescued",
    ) == [
        ("labelled", LEAGUE_ID, "League", False),
        ("rescued", LEAGUE_ID, "League", True),
    ]


def test_infers_missing_competition_from_most_frequent_shared_competition(models):
    details = [
        match("cup_1", "A", "C", competition_id="cup", competition="The Cup"),
        match("cup_2", "B", "C", competition_id="cup", competition="Cup"),
        match("cup_3", "B", "D", competition_id="cup", competition=None),
        match("league_1", "A", "E"),
        match("league_2", "B", "E"),
        match("rescued", "A", "B", competition_id=None),
        match("nothing_shared", "C", "E", competition_id=None),
    ]
    matches_df = competitions.matches_by_season(
        models(match_details=details).stg_match_details
    )
    assert rows(
        matches_df.where("rescued"),
        "match_id",
        "season",
        "competition_id",
        "competition",
    ) == [("rescued", 2025, "cup", "Cup")]


def test_resolves_home_team_by_override_then_venue_then_label(models):
    pipeline = models(
        match_details=[
            match("at_away_ground", venue_id="ground_B"),
            match("at_third_ground", venue_id="ground_C"),
            match("overridden", venue_id="ground_A"),
            match("overridden_wrongly"),
            match("unmapped", "a ", "B"),
        ],
        ref_match_home_team_override=[
            {"match_id": "overridden", "team_id": "b"},
            {"match_id": "overridden_wrongly", "team_id": "c"},
        ],
    )
    assert by_key(
        pipeline.resolved_matches,
        "match_id",
        "resolved_home",
        "decided_by",
        "label_agrees",
    ) == {
        "at_away_ground": ("b", "venue", False),
        "at_third_ground": ("a", "label", True),
        "overridden": ("b", "override", False),
        "overridden_wrongly": ("c", "override", False),
        "unmapped": (None, "label", False),
    }


def test_deduplication_prefers_record_with_correct_home_label(models):
    pipeline = models(
        match_details=[
            match("m1", "B", "A", venue_id="ground_A"),
            match("m2", "A", "B", (19.5, 10), venue_id="ground_A"),
            match("neutral_1", "D", "C"),
            match("neutral_2", "C", "D"),
            match("other_score", "A", "B", (21, 10)),
            match("unknown_1", "A", "Unmapped"),
            match("unknown_2", "E", "Unheard of"),
        ]
    )
    assert by_key(pipeline.fixture_records, "match_id", "kept_match_id") == {
        "m1": "m2",
        "m2": "m2",
        "neutral_1": "neutral_1",
        "neutral_2": "neutral_1",
        "other_score": "other_score",
        "unknown_1": "unknown_1",
        "unknown_2": "unknown_1",
    }
    assert rows(pipeline.kept_matches, "match_id") == rows(
        pipeline.fixture_records.where("is_kept"), "match_id"
    )
    assert_tables_equal(
        fixtures.dedupe_fixtures(pipeline.kept_matches), pipeline.kept_matches
    )


# Each case is (reported scores, home stats, away stats, corrected scores, league points).
# Stats are (tries, conversions, penalty goals, penalty tries).
SCORING_CASES = {
    "loss by exactly seven": ((28, 21), (4, 4, 0, 0), (3, 3, 0, 0), (28, 21), (5, 1)),
    "exact swap": ((10, 31), (4, 4, 1, 0), (1, 1, 1, 0), (31, 10), (5, 0)),
    "swap at the tolerance": ((12, 29), (4, 4, 1, 0), (1, 1, 1, 0), (29, 12), (5, 0)),
    "one past the tolerance": ((13, 31), (4, 4, 1, 0), (1, 1, 1, 0), (13, 31), (1, 4)),
    "both readings fit equally": (
        (20, 21),
        (4, 0, 0, 0),
        (4, 0, 0, 0),
        (20, 21),
        (2, 5),
    ),
    "draw": ((20, 20), (4, 1, 0, 0), (3, 0, 1, 0), (20, 20), (3, 2)),
    "penalty try hides a swap": (
        (10, 28),
        (3, 3, 0, 1),
        (1, 1, 1, 0),
        (10, 28),
        (1, 4),
    ),
    "no stats, loss by eight": ((18, 10), None, None, (18, 10), (4, 0)),
    "no score": ((None, None), (4, 0, 0, 0), None, (None, None), (None, None)),
}


def build_scoring_models(models, settings=Settings()):
    measures = ("tries", "conversions", "penalty_goals", "penalty_tries")
    return models(
        settings,
        match_details=[
            match(name, scores=case[0]) for name, case in SCORING_CASES.items()
        ],
        team_stats=[
            side(name, club, **dict(zip(measures, stats)))
            for name, case in SCORING_CASES.items()
            for club, stats in zip("AB", case[1:3])
            if stats
        ],
    )


def test_scores_are_corrected_and_points_awarded(models):
    fact_df = build_scoring_models(models).fact_team_match
    assert rows(
        fact_df,
        "match_id",
        "is_away",
        "team_score",
        "opponent_score",
        "is_score_swapped",
        "total_points",
    ) == [
        (
            name,
            is_away,
            corrected[team_index],
            corrected[1 - team_index],
            corrected != reported,
            points[team_index],
        )
        for name, (reported, _, _, corrected, points) in sorted(SCORING_CASES.items())
        for team_index, is_away in enumerate("NY")
    ]


def test_penalty_try_rules_are_configurable(models):
    rules = ScoringRules(
        penalty_tries_in_derived_score=True, penalty_tries_in_try_bonus=False
    )
    scored_df = build_scoring_models(models, Settings(rules)).scored_sides.where(
        "match_id = 'penalty try hides a swap'"
    )
    assert by_key(scored_df, "team_id", "team_score", "total_points") == {
        "a": (28, 4),
        "b": (10, 0),
    }


def test_team_without_known_opponent_has_fact_row_with_null_scores(models):
    pipeline = models(
        match_details=[match("unmapped", "A", "Nobody"), match("itself", "A", "A")],
        team_stats=[side("unmapped", "A", tries=4)],
    )
    assert pipeline.team_match_scores.isEmpty() and pipeline.team_match_points.isEmpty()
    assert rows(
        pipeline.fact_team_match,
        "match_id",
        "tries",
        "team_score",
        "is_score_swapped",
        "try_bonus_point",
    ) == [
        ("itself", None, None, None, None),
        ("itself", None, None, None, None),
        ("unmapped", None, None, None, None),
        ("unmapped", 4, None, None, None),
    ]


def test_dim_player_uses_most_frequent_attribute_values(models):
    pipeline = models(
        player_stats=[
            make_appearance("moved", club="A", name="Old", position="wing"),
            make_appearance(
                "moved", club="B", name="Recent", position="lock", game_date=20260101
            ),
            make_appearance(
                "nameless", name=None, position="unlisted", team_id="id_unlisted"
            ),
            make_appearance(
                "nameless", name=None, position="unlisted", team_id="id_unlisted"
            ),
            make_appearance("nameless", name="Once"),
            make_appearance("never placed", position=None),
        ]
    )
    team_keys = by_key(pipeline.dim_team, "team_id", "team_key")
    assert by_key(
        pipeline.dim_player, "player_id", *pipeline.dim_player.columns[2:]
    ) == {
        "moved": ("Recent", team_keys["b"], 2, 3, -1),
        "nameless": (None, None, -1, 1, -1),
    }


def test_returning_to_a_club_starts_a_new_spell(models):
    appearances = [
        ("A", 20250101),
        ("A", 20251201),
        ("B", 20260101),
        ("B", 20260201),
        ("A", 20260201),
        ("C", 20260230),
    ]
    pipeline = models(
        player_stats=[
            make_appearance("p", club=club, game_date=day) for club, day in appearances
        ]
    )
    assert rows(
        players.player_club_spells(
            pipeline.stg_player_stats, pipeline["ref_team_name_mapping"]
        )
    ) == [
        ("p", 1, "a", date(2025, 1, 1), date(2026, 1, 1), 2),
        ("p", 2, "b", date(2026, 1, 1), date(2026, 2, 1), 1),
        ("p", 3, "a", date(2026, 2, 1), None, 1),
    ]


def test_dim_date_joins_rounds_by_date_range(models):
    date_ranges = {
        1: (date(1, 1, 1), date(2025, 1, 2)),
        2: (date(2025, 1, 2), date(2025, 1, 2)),
        3: (date(2025, 1, 3), date(2025, 1, 1)),
        4: (None, date(2025, 1, 3)),
    }
    rounds = [
        {"round_id": round_id, "start_date": start, "end_date": end}
        for round_id, (start, end) in date_ranges.items()
    ]
    dim_date_df = models(
        Settings(calendar=Calendar(date(2025, 1, 1), date(2025, 1, 3))),
        ref_rounds=rounds,
    ).dim_date
    assert rows(dim_date_df, "date_id", "round_id") == [
        (20250101, 1),
        (20250102, 1),
        (20250102, 2),
        (20250103, None),
    ]

"""Hand-computed tests of ties, nulls and boundaries for queries that are otherwise only validated against SQL."""

import hashlib
import math
from datetime import date, datetime

import pytest

from ruckmart.catalog import QUERIES
from ruckmart.config import UNIDENTIFIED_PLAYER
from tests.building import (
    LEAGUE_ID,
    make_appearance,
    write_source_files,
    timestamp_at_hour,
    make_input_tables,
    match,
    side,
)
from tests.comparing import by_key, rows


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on a small league dataset containing the given rows."""
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_source_files(tmp_path, make_input_tables(**tables))
    ).toArrow()


def compute_hash_key(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def make_registry_rows(**day_by_match):
    return [
        {"match_id": match_id, "date": f"2025-10-{day:02}"}
        for match_id, day in day_by_match.items()
    ]


def make_stadium(stadium_id, club, latitude, venue_type="Primary Home"):
    coordinates = {"latitude": latitude, "longitude": 0.0}
    return {
        "stadium_id": stadium_id,
        "club_name": f"{club} Town",
        "venue_type": venue_type,
    } | coordinates


def test_player_fact_sums_distinct_rows_and_resolves_dimension_keys(ask):
    players = [make_appearance("p", tries=1, position="wing")] * 2 + [
        make_appearance("p", tries=2, position="lock")
    ]
    players += [
        make_appearance("q", club="C", position="Hook"),
        make_appearance("r", team_id=None),
        make_appearance("s", "m2 twin"),
    ]
    players += [make_appearance("t", "m3", "D")]
    details = [
        match("m1"),
        match("m2 twin"),
        match("m3", "E", "F", home_team_id="id_D", away_team_id="id_D"),
    ]
    fact = ask("fact_player_match", match_details=details, player_stats=players)
    assert by_key(
        fact,
        "appearance_key",
        "team_key",
        "date_key",
        "position_key",
        "source_rows",
        "tries",
    ) == {
        compute_hash_key("m1~p~id_A"): (compute_hash_key("a"), 20251004, 2, 2, 3),
        compute_hash_key("m1~q~id_C"): (None, 20251004, -1, 1, None),
        compute_hash_key("m3~t~id_D"): (compute_hash_key("e"), 20251004, 1, 1, None),
    }


def test_stadium_key_hashes_unnormalized_id(ask):
    stadiums = ask(
        "dim_stadium",
        ref_stadium=[
            {"stadium_id": "alpha"},
            {"stadium_id": " Alpha", "postcode": "007"},
        ],
    )
    assert by_key(stadiums, "stadium_key", "postcode") == {
        198567651995485691: None,
        compute_hash_key(" Alpha"): "007",
    }


def test_position_dimension_does_not_add_unknown_member(ask):
    positions = ask(
        "dim_position", ref_position=[{"position_id": 4, "shirt_number": "4/5"}]
    )
    assert rows(positions) == [(4, None, None, None, None, "4/5")]


def test_staged_team_stats_keep_latest_batch_including_duplicates(ask):
    latest = side(
        "m1", "A", tries=None, possession=math.nan, landed_at=timestamp_at_hour(5)
    )
    staged = ask(
        "stg_team_stats", team_stats=[side("m1", "A", tries=3), latest, latest]
    )
    assert rows(staged, "tries", "possession") == [(None, None)] * 2


def test_roster_covers_all_seasons_and_excludes_superseded_squads(ask):
    squads = [
        side("m1", "A", players=["dropped"]),
        side("m1", "A", players=["p", "p", None], landed_at=timestamp_at_hour(5)),
    ]
    squads += [
        side("old", "B", players=["p", UNIDENTIFIED_PLAYER]),
        side("m1", "B"),
        side("m1", "C", players=["c"]),
    ]
    roster = ask(
        "season_roster",
        match_details=[match("m1")],
        team_stats=squads,
        player_stats=[make_appearance("p", "x")],
    )
    assert rows(roster) == [(UNIDENTIFIED_PLAYER, 1, False), ("p", 2, True)]


def test_duplicate_key_check_distinguishes_exact_duplicates_from_conflicts(ask):
    result = ask(
        "duplicate_key_violations",
        player_stats=[
            make_appearance("p"),
            make_appearance("p", landed_at=timestamp_at_hour(9)),
            make_appearance("p", tries=0),
            make_appearance("q"),
        ],
        team_stats=[side("m1", "A")] * 2
        + [side("m1", "B"), side("m1", "B", landed_at=timestamp_at_hour(5))],
        ref_stadium=[make_stadium("s1", "A", 0.0), make_stadium("s2", "A", 0.0)],
    )
    assert rows(result) == [
        ("dim_team", "a", "", 2, 2),
        ("stg_player_stats", "m1", "p", 3, 2),
        ("stg_team_stats", "m1", "id_A", 2, 1),
    ]


def test_orphan_keys_include_duplicate_match_ids_and_out_of_range_dates(ask):
    result = ask(
        "orphan_key_violations",
        match_details=[match("m1"), match("twin"), match("late", "A", "Unmapped")],
        match_registry=[
            *make_registry_rows(m1=4, twin=4),
            {"match_id": "late", "date": "2027-01-01"},
        ],
        team_stats=[
            side("twin", "A"),
            side("twin", "A", landed_at=timestamp_at_hour(5)),
            side("m1", "A"),
        ],
        ref_team=[{"team_id": "a"}],
    )
    assert rows(result) == [
        ("fact_team_match", "date_key", "20270101", 2),
        ("team_match_stats", "team_id", "b", 1),
        ("team_stats", "match_id", "twin", 2),
    ]


def test_side_without_stats_gets_first_applicable_reason(ask):
    result = ask(
        "sides_without_stats",
        match_details=[
            match("m1"),
            match("m1 twin"),
            match("m2", "C", "D", home_team_id=None),
        ],
        team_stats=[side("m1 twin", "A"), side("other", "D")],
        player_stats=[make_appearance("p")] * 2
        + [make_appearance("q", "m2", team_id=None)],
    )
    assert rows(result) == [
        ("m1", "away", "id_B", "no_team_history", 0),
        ("m1", "home", "id_A", "under_twin", 2),
        ("m2", "away", "id_D", "not_recorded", 0),
        ("m2", "home", None, "no_source_id", 0),
    ]


def test_penalty_try_inclusion_is_inferred_from_score(ask):
    cases = {"m1": (17, 3, 1), "m2": (22, 3, 1), "m3": (18, 3, 1), "m4": (24, 4, 2)}
    cases |= {"no penalty try": (15, 3, 0), "no tries": (7, None, 1)}
    result = ask(
        "penalty_try_audit",
        match_details=[
            match(match_id, scores=(score, 0))
            for match_id, (score, _, _) in cases.items()
        ],
        team_stats=[
            side(match_id, "A", tries=tries, penalty_tries=penalty_tries)
            for match_id, (_, tries, penalty_tries) in cases.items()
        ],
    )
    assert by_key(result, "match_id", "gap", "verdict", "bonus_double_counted") == {
        "m1": (2, "included", True),
        "m2": (7, "separate", False),
        "m3": (3, "unclear", False),
        "m4": (4, "included", False),
    }


def test_try_bonus_variants_exclude_penalty_tries_or_impute_only_missing_counts(ask):
    players = [
        make_appearance("p", "m2", tries=3),
        make_appearance("q", "m2", tries=1),
        make_appearance("r", "m1", "B", tries=9),
    ]
    result = ask(
        "try_bonus_variants",
        match_details=[match("m1"), match("m2", scores=(30, 0))],
        team_stats=[
            side("m1", "A", tries=3, penalty_tries=1),
            side("m1", "B", tries=0),
        ],
        player_stats=players + [make_appearance("s", "m2", "B", tries=2)] * 2,
    )
    assert rows(result) == [(2025, "a", 2, 9, 8, 10, 1), (2025, "b", 2, 0, 0, 0, 1)]


def test_totals_are_reconciled_only_when_both_sources_are_non_null(ask):
    players = [make_appearance("p", tries=1, carries=5, passes=3)] * 2 + [
        make_appearance(UNIDENTIFIED_PLAYER, tries=1)
    ]
    stats = [side("m1", "A", tries=3, carries=5, tackles_made=80)]
    result = ask(
        "reconcile_team_player_totals",
        team_stats=stats,
        player_stats=[*players, make_appearance("q")],
    )
    assert rows(result) == [("m1", "id_A", "tries", 3, 2, 2, 1)]


def test_squad_coverage_includes_empty_squads_and_excludes_null_squads(ask):
    squads = [
        side("m1", "A", players=["p", "p", "q", "new", None]),
        side("m1", "B", players=[]),
        side("m1", "C"),
    ]
    players = [
        make_appearance("p"),
        make_appearance("p"),
        make_appearance("extra"),
        make_appearance("q", club="B"),
    ]
    result = ask("squad_coverage", team_stats=squads, player_stats=players)
    assert rows(result) == [("m1", "id_A", 3, 1, 1, 1), ("m1", "id_B", 0, 0, 1, 0)]


def test_player_id_conflict_requires_two_teams_on_same_valid_date(ask):
    players = [
        make_appearance("p"),
        make_appearance("p", "m2", "B", name=None),
        make_appearance("p", "m3", "C", name="Other"),
    ]
    players += [
        make_appearance("p", game_date=20251011, name="Later"),
        make_appearance("q"),
        make_appearance("q", team_id=None),
    ]
    players += [make_appearance("r", club=club, game_date=20250230) for club in "AB"]
    assert rows(ask("conflated_player_ids", player_stats=players)) == [
        ("p", 2, 1, date(2025, 10, 4), 3, 2)
    ]


def test_misattributed_row_resolves_by_most_matches_then_lowest_id(ask):
    players = [
        make_appearance("z", name="Ana"),
        make_appearance("z", "m2", name="Ana"),
        *[make_appearance("a", name="Ana")] * 3,
    ]
    players += [
        make_appearance(player_id, name="Bo")
        for player_id in ("b", "c", UNIDENTIFIED_PLAYER)
    ] + [make_appearance("d", name="bo")]
    assert rows(ask("misfiled_player_rows", player_stats=players)) == [
        ("m1", "id_A", "Ana", "a", "z", 1, 2),
        ("m1", "id_A", "Bo", "c", "b", 1, 1),
    ]


def test_venue_club_inference_requires_multiple_matches_with_one_common_club(ask):
    matchups_by_venue = {
        "ground_A": ["BC", "DB"],
        "shared": ["AB", "BA"],
        "once": ["EE"],
    }
    fixtures = [
        (venue, clubs)
        for venue, matchups in matchups_by_venue.items()
        for clubs in matchups
    ]
    details = [
        match(f"m{n}", *clubs, (n, 0), venue_id=venue)
        for n, (venue, clubs) in enumerate(fixtures)
    ]
    assert rows(
        ask(
            "infer_venue_clubs",
            match_details=[*details, match("x", away="?", venue_id="ground_A")],
        )
    ) == [
        ("ground_A", 2, "b", 2, "b", "a"),
        ("once", 1, "e", 1, None, None),
        ("shared", 2, "a", 2, None, None),
    ]


def test_team_ids_cluster_transitively_by_non_blank_accent_sensitive_names(ask):
    names = [("1", "Oak"), ("2", " OAK "), ("2", "Elm"), ("3", "elm"), ("4", "Élm")]
    names += [("4", " "), ("5", ""), (None, "Oak")]
    details = [
        match(f"m{n}", name, None, home_team_id=team_id)
        for n, (team_id, name) in enumerate(names)
    ]
    result = rows(ask("team_identity_clusters", match_details=details))
    assert result == [
        ("1", "1", 3, 2),
        ("2", "1", 3, 2),
        ("3", "1", 3, 2),
        ("4", "4", 1, 1),
        ("5", "5", 1, 0),
    ]


def test_player_ids_are_linked_by_two_matches_with_same_name_and_team(ask):
    spellings = {"p": ("Zoé", "A"), "q": ("ZOÉ ", "A"), "r": ("Zoé", "B")}
    players = [
        make_appearance(player_id, match_id, club, name=name)
        for player_id, (name, club) in spellings.items()
        for match_id in "12"
    ]
    result = rows(
        ask(
            "player_identity_clusters",
            player_stats=players + [make_appearance("stray", name="Zoé")] * 2,
        )
    )
    assert result == [
        ("p", "p", 2),
        ("q", "p", 2),
        ("r", "r", 1),
        ("stray", "stray", 1),
    ]


def test_head_to_head_selects_latest_match_by_date_then_highest_id(ask):
    details = [
        match("m9", "B", "A"),
        match("m1", scores=(5, 0)),
        match("m2", scores=(3, 3)),
    ]
    result = ask(
        "head_to_head",
        match_details=details,
        match_registry=make_registry_rows(m9=4, m1=11, m2=11),
    )
    assert rows(result) == [("a", "b", 3, 1, 1, 1, 18, 23, date(2025, 10, 11), None)]


def test_away_ratio_requires_both_means_and_positive_home_mean(ask):
    stats = [
        side("m1", "A", tries=4, kicks=0),
        side("m2", "A", tries=1, kicks=7, passes=9),
    ]
    result = ask(
        "home_away_splits",
        match_details=[match("m1"), match("m2", "C", "A")],
        team_stats=stats,
    )
    assert rows(result) == [
        ("a", "kicks", 1, 1, 0, 7, None),
        ("a", "passes", 0, 1, None, 9, None),
        ("a", "tries", 1, 1, 4, 1, 0.25),
    ]


def test_travel_distance_uses_primary_venues_and_is_null_without_home_team(ask):
    result = ask(
        "travel_and_rest",
        match_details=[match("m1"), match("m2", "C", "B"), match("m3")],
        match_registry=make_registry_rows(m1=4, m2=4, m3=11),
        ref_match_home_team_override=[{"match_id": "m3", "team_id": "f"}],
        ref_stadium=[
            make_stadium("1", "A", 0.0),
            make_stadium("2", "A", 50.0),
            make_stadium("3", "B", 1.0),
            make_stadium("0", "C", 9.0, "x"),
        ],
    )
    assert rows(result, "match_id", "team_id", "rest_days", "travel_km") == [
        ("m1", "a", None, 0),
        ("m1", "b", None, pytest.approx(6371 * math.pi / 180)),
        ("m2", "b", 0, None),
        ("m2", "c", None, 0),
        ("m3", "a", 7, None),
        ("m3", "b", 7, None),
    ]


def test_match_without_home_team_counts_once_in_away_matches(ask):
    override = [{"match_id": "m1", "team_id": "f"}]
    details = [match("m1"), match("m2", scores=(3, 7))]
    result = ask(
        "dashboard_totals", match_details=details, ref_match_home_team_override=override
    )
    totals = {row[:4]: row[4:] for row in rows(result)}
    assert totals["*", "*", "*", "*"] == (4, 2, 2, 9, 10)
    assert totals["2025", LEAGUE_ID, "*", "away"] == (3, 2, 2, 8, pytest.approx(37 / 3))
    assert totals["*", "*", "a", "home"] == (1, 1, 0, 1, 3) and len(totals) == 4 * 8


def test_opponent_baseline_excludes_all_matches_against_profiled_club(ask):
    cases = {"m1": ("A", 5), "m2": ("A", 3), "m3": ("C", 1), "m4": ("D", None)}
    result = ask(
        "opposition_profile",
        match_details=[
            match(match_id, home_club, "B", (int(match_id[1]), 0))
            for match_id, (home_club, _) in cases.items()
        ],
        team_stats=[
            side(match_id, "B", offloads=offloads)
            for match_id, (_, offloads) in cases.items()
        ]
        + [side("m1", "A", offloads=9)],
    )
    assert rows(result) == [("a", "offloads", 2, 4, 1), ("c", "offloads", 1, 1, 4)]


def test_win_drivers_skip_ties_and_constant_differences(ask):
    cases = {"m1": ((10, 0), 3), "m2": ((5, 5), 2), "m3": ((3, 13), 1)}
    stats = [
        side(match_id, "A", kicks=kicks, passes=9)
        for match_id, (_, kicks) in cases.items()
    ]
    stats += [side(match_id, "B", kicks=2, passes=4) for match_id in cases]
    details = [
        match(match_id, scores=scores) for match_id, (scores, _) in cases.items()
    ]
    result = {
        row[0]: row[1:]
        for row in rows(ask("win_drivers", match_details=details, team_stats=stats))
    }
    assert len(result) == 36 and result["kicks"] == (3, 2, 2, pytest.approx(1))
    assert result["passes"] == (3, 2, 1, None) and result["tries"] == (0, 0, 0, None)


def test_season_ratios_use_only_rows_with_both_values_non_null(ask):
    august = {"game_date": 20250801}
    players = [
        make_appearance(
            "p",
            tackles_made=3,
            tackles_missed=1,
            carries=0,
            metres_carried=5.0,
            **august,
        )
    ] * 2
    players += [
        make_appearance("p", "m2", tackles_made=10, carries=4, **august),
        make_appearance("p", game_date=20250731),
    ]
    result = ask(
        "player_season_totals",
        player_stats=[*players, make_appearance("p", game_date=0, tries=9)],
    )
    assert rows(
        result,
        "season",
        "matches",
        "tries",
        "tackles_made",
        "tackle_success",
        "metres_per_carry",
    ) == [
        (2024, 1, None, None, None, None),
        (2025, 2, None, 13, 0.75, None),
    ]


def test_leaderboard_includes_all_players_tied_for_tenth(ask):
    totals = [20, 20, 18, 17, 16, 15, 14, 13, 12, 5, 5, 4]
    players = [
        make_appearance(f"p{n}", points=total, tries=0)
        for n, total in enumerate(totals)
    ]
    players += [
        make_appearance(UNIDENTIFIED_PLAYER, points=99),
        make_appearance("p0", "m2"),
    ]
    result = ask(
        "player_leaderboards",
        player_stats=[row | {"competition_id": LEAGUE_ID} for row in players],
    )
    assert [rank for (rank,) in rows(result, "place")] == [
        1,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
    ]
    assert by_key(result, "player_id", "matches")["p0"] == 2


def test_equal_means_share_percentile_among_players_with_at_least_five_values(ask):
    carries_by_player = {
        "low": [1] * 5,
        "mid": [2] * 5,
        "same": [1, 3, 1, 3, 2],
        "top": [9] * 5,
        "few": [5] * 4 + [None],
    }
    players = [
        make_appearance(player_id, f"m{n}", carries=carries)
        for player_id in carries_by_player
        for n, carries in enumerate(carries_by_player[player_id])
    ]
    players += [
        make_appearance("both", f"m{n}", carries=0, position=("wing", "lock")[n % 2])
        for n in range(6)
    ]
    assert by_key(
        ask("player_percentiles", player_stats=players),
        "player_id",
        "position_group",
        "percentile",
    ) == {
        **{
            player_id: ("Front Row", percentile)
            for player_id, percentile in (
                ("low", 25),
                ("mid", 75),
                ("same", 75),
                ("top", 100),
            )
        },
        "both": ("Second Row", 100),
    }


def test_workload_window_spans_exactly_28_days(ask):
    appearance_stats = [
        (20251001, 1, None),
        (20251028, 2, 8),
        (20251029, None, None),
        (20251029, 60, 40),
    ]
    players = [
        make_appearance("p", game_date=game_date, carries=carries, tackles_made=tackles)
        for game_date, carries, tackles in appearance_stats
    ]
    result = rows(ask("player_workload", player_stats=players))
    assert [row[2:] for row in result] == [
        (1, 1, 1, None),
        (10, 11, 2, 27),
        (100, 110, 2, 1),
    ]


def test_squad_changes_skip_squads_without_identified_players(ask):
    squads = {
        "m3": ["p", "q", "q"],
        "m2": [UNIDENTIFIED_PLAYER, None],
        "m1": ["q", "r", "s"],
        "unstaged": ["x"],
    }
    result = ask(
        "squad_changes",
        match_details=[match(match_id) for match_id in ("m1", "m2", "m3")],
        match_registry=make_registry_rows(m3=4, m2=11, m1=18),
        team_stats=[
            side(match_id, "A", players=players) for match_id, players in squads.items()
        ],
    )
    assert rows(result) == [
        ("id_A", "m1", "m3", 3, 1, 2, 1),
        ("id_A", "m3", None, 2, None, None, None),
    ]


def test_pack_weight_averages_only_forwards_with_known_weights(ask):
    players = [make_appearance("p", weight_kg=120.0)] * 2 + [
        make_appearance("q", position="lock", weight_kg=100.0)
    ]
    players += [
        make_appearance("r", weight_kg=math.nan),
        make_appearance("back", position="wing", weight_kg=80.0),
    ]
    stats = [
        side("m1", "A", scrums_won=3, total_scrums=4, lineouts_won=0, total_lineouts=0)
    ]
    result = ask(
        "pack_profile",
        player_stats=[*players, make_appearance("s", club="B")],
        team_stats=stats,
    )
    assert rows(result) == [
        ("m1", "id_A", 3, 2, 110, 0.75, None),
        ("m1", "id_B", 1, 0, None, None, None),
    ]


def test_streaming_totals_deduplicate_regardless_of_arrival_delay(ask):
    players = [
        make_appearance("p", tries=2),
        make_appearance("p", tries=2, landed_at=timestamp_at_hour(9000)),
    ]
    result = ask(
        "stream_player_totals",
        player_stats=[*players, make_appearance("p", game_date=20259999)],
    )
    assert rows(result) == [("p", 2, 2, 0, 0, 0, 20259999)]


def test_window_start_includes_midnight_and_three_day_delay_is_not_late(ask):
    midnight = datetime(2025, 10, 8)
    arrivals = [
        (datetime(2025, 10, 7, 23, 59), 20251004),
        (midnight, 20251004),
        (midnight, 0),
    ]
    players = [
        make_appearance("p", landed_at=landed_at, game_date=game_date)
        for landed_at, game_date in arrivals
    ]
    windows = {
        row[0].day: row[1:]
        for row in rows(ask("stream_arrival_windows", player_stats=players))
    }
    assert windows == {
        1: ("unknown", 1, 0, 0, 3),
        **dict.fromkeys(range(2, 8), ("unknown", 3, 1, 1, 4)),
        8: ("unknown", 2, 1, 1, 4),
    }


def test_imputation_prefers_first_duplicate_match_over_player_totals(ask):
    players = [make_appearance("p", "m3", "B", tries=1, conversion_goals=2)] * 2 + [
        make_appearance("q", "m4", "B", tries=7)
    ]
    result = ask(
        "complete_team_stats",
        match_details=[
            *(match(match_id) for match_id in ("m1", "m2", "m3", "m4")),
            match("n", "C", "D"),
        ],
        team_stats=[
            side("m2", "A", conversions=1),
            side("m3", "A", tries=9),
            side("n", "C", tries=5),
        ],
        player_stats=[
            *players,
            make_appearance(UNIDENTIFIED_PLAYER, "m3", "B", tries=1),
            make_appearance("r", tries=8),
        ],
    )
    assert by_key(
        result,
        "team_id",
        "origin",
        "from_match_id",
        "player_rows",
        "tries",
        "conversions",
    ) == {
        "a": ("twin", "m2", 0, None, 1),
        "b": ("players", "m3", 2, 2, 2),
        "c": ("own", "n", 0, 5, None),
        "d": ("none", None, 0, None, None),
    }


def test_imputation_excludes_duplicate_rows_and_null_team_ids(ask):
    duplicate_rows = [
        make_appearance("p", tries=1, metres_carried=metres)
        for metres in (None, float("nan"))
    ]
    distinct_rows = [
        make_appearance("p", tries=1, weight_kg=90.0),
        make_appearance(None, tries=2),
    ]
    result = ask(
        "complete_team_stats",
        match_registry=make_registry_rows(m1=4, m2=5) * 2,
        match_details=[match("m1", away_team_id=None), match("m2", "C", "C")],
        player_stats=[
            *duplicate_rows,
            *distinct_rows,
            make_appearance("q", team_id=None),
            make_appearance("r", "m2", "C", tries=3),
        ],
    )
    assert rows(
        result, "match_id", "side", "origin", "player_rows", "tries", "metres_carried"
    ) == [
        *[("m1", "away", "none", 0, None, None)] * 2,
        *[("m1", "home", "players", 3, 4, None)] * 2,
        *[("m2", "away", "players", 1, 3, None)] * 2,
        *[("m2", "home", "players", 1, 3, None)] * 2,
    ]

"""Tests for the entity resolution jobs that have no SQL equivalent."""

from collections import Counter

import pytest

from ruckmart.config import UNIDENTIFIED_PLAYER
from ruckmart.identity import persons, queries
from ruckmart.sources.tables import SourceFolder
from tests.brute_force import edit_distance
from tests.building import make_appearance
from tests.comparing import by_key, rows, run_sql


@pytest.mark.parametrize("tables", ["sample_folder", "scrambled_folder"])
def test_alias_suggestions_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    mapping = dict(
        zip(*run_sql("FROM ref_team_name_mapping", folder).to_pydict().values())
    )
    team_names_sql = "SELECT unnest([home_team, away_team]) FROM match_details UNION ALL SELECT team FROM player_stats"
    expected = {}
    for name, count in Counter(
        run_sql(team_names_sql, folder).column(0).drop_null().to_pylist()
    ).items():
        if name not in mapping:
            normalized = name.strip(" ").lower()
            distance, closest = min(
                (edit_distance(normalized, candidate.strip(" ").lower()), candidate)
                for candidate in mapping
            )
            expected[name] = (
                (count, closest, mapping[closest], distance)
                if distance <= 2
                else (count, None, None, None)
            )
    suggestions_df = queries.suggest_team_aliases(spark, folder)
    assert expected and by_key(suggestions_df, *suggestions_df.columns) == expected


def test_splits_distinct_people_but_not_name_variants_or_transfers(models):
    heavy = {"weight_kg": 120.0, "height_cm": 190.0}
    light = {"weight_kg": 80.0, "height_cm": 175.0}
    # Each inner list holds the appearances of one synthetic person.
    people = [
        [
            make_appearance("shared", name="Zoé O’Ward", **heavy),
            make_appearance(
                "shared", name="Zoé O’Ward", match_id="m2", game_date=20251011
            ),
            make_appearance("shared", name="ZOE O'WARD "),
            make_appearance("shared", name="Z. O’Ward"),
            make_appearance("shared", name='Zoé O’Ward (note: "captain")'),
            make_appearance("shared", name="Zoé Newname", **heavy),
            make_appearance("shared", name="Zoé O’Ward", club="B", game_date=20260901),
        ],
        [make_appearance("shared", name="Ulf Berg", club="C", **light)],
        [make_appearance("namesakes", name="Kim Lee", club="A", **heavy)],
        [make_appearance("namesakes", name="Kim Lee", club="B", **light)],
        [
            make_appearance("single", name=name)
            for name in ("Ana Roy", "A. Roy", "", "?", None)
        ],
        [make_appearance(UNIDENTIFIED_PLAYER, name="Jo Fox")],
        [make_appearance(UNIDENTIFIED_PLAYER, name="Jan Fox")],
        [make_appearance(UNIDENTIFIED_PLAYER, name="TBC")],
    ]
    tables = models(
        player_stats=[
            row | {"points": index}
            for index, appearances in enumerate(people)
            for row in appearances
        ]
    )
    split_df = persons.split_conflated_players(
        tables["player_stats"], tables["ref_team_name_mapping"]
    )
    assigned_df = persons.assign_persons(tables["player_stats"], split_df)
    person_ids = by_key(
        assigned_df.select("points", "person_id").distinct(), "points", "person_id"
    )

    assert len(set(person_ids.values())) == len(people)
    assert [person_ids[index] for index in (0, 4, 7)] == [
        "shared",
        "single",
        UNIDENTIFIED_PLAYER,
    ]
    assert rows(
        split_df.where("person_id = 'shared'")
        .select("person_name", "persons")
        .distinct()
    ) == [("Zoé O’Ward", 2)]


def test_splitting_resolves_same_day_club_conflicts(spark, sample_folder):
    tables = SourceFolder(spark, sample_folder)
    assigned_df = persons.assign_persons(
        tables["player_stats"], queries.split_conflated_players(spark, sample_folder)
    )
    clubs_df = tables["ref_team_name_mapping"].toDF("team", "club")
    identified_df = assigned_df.join(clubs_df, "team").where(
        "name IS NOT NULL AND game_date > 0"
    )
    identified_df = identified_df.where(f"person_id != '{UNIDENTIFIED_PLAYER}'")

    def count_conflicts(id_column):
        appearances_df = identified_df.select(id_column, "game_date", "club").distinct()
        return (
            appearances_df.groupBy(id_column, "game_date")
            .count()
            .where("count > 1")
            .count()
        )

    assert count_conflicts("player_id") > 50
    assert count_conflicts("person_id") == 0


def test_two_source_ids_for_same_club_and_day_do_not_conflict(models):
    appearances = [
        make_appearance("p"),
        make_appearance("p", "twin", team_id="second id of A"),
    ]
    tables = models(
        player_stats=[*appearances, make_appearance("p", "m2", "B", game_date=20260901)]
    )
    assert persons.split_conflated_players(
        tables["player_stats"], tables["ref_team_name_mapping"]
    ).isEmpty()


def test_unnamed_rows_are_assigned_by_club_or_body_measurements(models):
    light = {"weight_kg": 80.0, "height_cm": 175.0}
    named = [
        *[make_appearance("p", name="Zoé Ward")] * 2,
        make_appearance("p", club="B", name="Ulf Berg", **light),
    ]
    unnamed = [
        make_appearance("p", club="B", name=None),
        make_appearance("p", club="C", name="TBC", **light),
    ]
    tables = models(
        player_stats=[*named, *unnamed, make_appearance("p", club="D", name=None)]
    )
    split_df = persons.split_conflated_players(
        tables["player_stats"], tables["ref_team_name_mapping"]
    )
    assigned_df = (
        persons.assign_persons(tables["player_stats"], split_df)
        .select("team", "person_id")
        .distinct()
    )
    person_by_team = by_key(assigned_df, "team", "person_id")
    assert (
        person_by_team["A"]
        == person_by_team["D"]
        == "p"
        != person_by_team["B"]
        == person_by_team["C"]
    )

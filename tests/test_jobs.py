"""Tests for batch job outputs, recovery from interruption and idempotency."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from ruckmart.config import SeasonScope
from ruckmart.jobs import build, download, extract, queries, updates
from ruckmart.plans.models import MARTS, Models, SeasonModels
from ruckmart.schemas import MATCH_ATTRIBUTES, MATCH_FILE, PLAYER_FILE
from ruckmart.sources.tables import TablesWithOverrides
from ruckmart.statements import statement
from tests.brute_force import read_landed_rows
from tests.building import (
    make_appearance,
    to_arrow_table,
    write_source_files,
    create_dataframes,
    timestamp_at_hour,
    make_landed_file,
    make_input_tables,
    match,
    to_parquet_bytes,
    side,
)
from tests.comparing import assert_tables_equal, by_key, rows, run_sql

SMALL_SEASON = make_input_tables(
    match_details=[match("m1"), match("cup", "C", "D", competition_id="cup")],
    team_stats=[
        side("m1", "A", tries=4, entries_22m=9, players=["p1", "no file"]),
        side("old", "A", players=["p2"]),
    ],
    player_stats=[
        make_appearance("p1"),
        make_appearance("p2"),
        make_appearance("p2", "old"),
        make_appearance("never named"),
    ],
)
SMALL_SEASON_SUMMARY = [
    ("match_details", 1, 1, 0, date(2025, 10, 4), date(2025, 10, 4), 0, 0),
    ("player_stats", 2, 1, 0, date(2025, 10, 4), date(2025, 10, 4), 2, 1),
    ("team_stats", 1, 1, 0, date(2025, 10, 4), date(2025, 10, 4), 0, 1),
]


def test_extract_recovers_from_interruption_and_ignores_empty_input(
    spark, warehouse, stop_at_commit
):
    tables = create_dataframes(spark, SMALL_SEASON)
    stop_at_commit("team_stats")
    with pytest.raises(InterruptedError):
        extract.extract_season(tables, warehouse, SeasonScope())
    assert (
        rows(extract.extract_season(tables, warehouse, SeasonScope()))
        == SMALL_SEASON_SUMMARY
    )

    extract.extract_season(
        create_dataframes(spark, make_input_tables()), warehouse, SeasonScope()
    )
    assert [(name, df.count()) for name, df in warehouse.items()] == [
        row[:2] for row in SMALL_SEASON_SUMMARY
    ]


def test_download_requests_only_files_needed_for_season(spark, warehouse, tmp_path):
    for kind, table_name in (
        ("match", "match_details"),
        ("team", "team_stats"),
        ("player", "player_stats"),
    ):
        (tmp_path / kind).mkdir()
        for source_id in {row[f"{kind}_id"] for row in SMALL_SEASON[table_name]}:
            source_rows = [
                row
                for row in SMALL_SEASON[table_name]
                if row[f"{kind}_id"] == source_id
            ]
            table = to_arrow_table(table_name, source_rows).rename_columns(
                download.SOURCE_COLUMN_NAMES if kind == "team" else {}
            )
            pq.write_table(table, tmp_path / kind / f"{source_id}.parquet")
    tables = create_dataframes(spark, {"ref_team": SMALL_SEASON["ref_team"]})
    with pytest.raises(FileNotFoundError, match="registry"):
        download.download_season(tmp_path.as_uri(), tables["ref_team"], SeasonScope())

    registry = to_arrow_table("match_registry", SMALL_SEASON["match_registry"] * 2)
    pq.write_table(registry, tmp_path / "match" / "match_registry.parquet")
    downloaded = download.download_season(
        tmp_path.as_uri(), tables["ref_team"], SeasonScope()
    )
    assert rows(downloaded["team_stats"], "entries_22m") == [(None,), (9,)]
    assert by_key(downloaded["file_status"], "path", "status") == {
        "match/match_registry.parquet": "ok",
        **{
            f"{path}.parquet": "ok"
            for path in ("match/m1", "match/cup", "team/id_A", "player/p1", "player/p2")
        },
        **{f"{path}.parquet": "missing" for path in ("team/id_B", "player/no%20file")},
    }
    assert (
        rows(
            extract.extract_season(
                TablesWithOverrides(tables, downloaded), warehouse, SeasonScope()
            )
        )
        == SMALL_SEASON_SUMMARY
    )


def test_store_season_reports_missing_truncated_and_empty_files(
    spark, warehouse, tmp_path
):
    # The corrupt files are synthetic.
    player_bytes = to_parquet_bytes(
        to_arrow_table(
            "player_stats",
            [make_appearance("p1", tries=2)] * 2 + [make_appearance("p1", "old")],
        )
    )
    team_rows = [
        side("m1", "A", tries=4, players=["p1", None]),
        side("old", "A", players=["cut", "blank", "gone", "a+b"]),
    ]
    files = {
        "match/m1": to_parquet_bytes(
            to_arrow_table("match_details", [match("misfiled"), match("m1", "C", "D")])
        ),
        "team/id_A": to_parquet_bytes(to_arrow_table("team_stats", team_rows)),
        "team/id_B": to_parquet_bytes(to_arrow_table("team_stats", [])),
        **{
            "player/p1": player_bytes,
            "player/a+b": player_bytes,
            "player/cut": player_bytes[:-9],
            "player/blank": b"",
        },
        "player/unwanted": player_bytes,
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / f"{path}.parquet").write_bytes(content)
    tables = create_dataframes(spark, SMALL_SEASON)

    def store_season(source_url):
        return download.store_season(
            source_url,
            tables["match_registry"],
            tables["ref_team"],
            SeasonScope(),
            warehouse,
        )

    assert rows(store_season(tmp_path.as_uri())) == [
        ("match", "cup", "missing", None, 0, 0),
        ("match", "m1", "ok", 2, 1, 0),
        ("player", "a+b", "ok", 3, 2, 4),
        ("player", "blank", "unreadable", None, 0, 0),
        ("player", "cut", "unreadable", None, 0, 0),
        ("player", "gone", "missing", None, 0, 0),
        ("player", "p1", "ok", 3, 2, 4),
        ("team", "id_A", "ok", 2, 1, 4),
        ("team", "id_B", "empty", 0, 0, 0),
    ]
    assert (
        rows(store_season((tmp_path / "nowhere").as_uri()), "status")
        == [("missing",)] * 2
    )
    assert rows(warehouse["team_stats"], "match_id", "players") == [
        ("m1", '["p1",null]')
    ]


def test_backfill_overwrites_only_requested_seasons(spark, warehouse):
    registry = [
        {"match_id": "old", "date": "2025-07-31"},
        {"match_id": "new", "date": "2025-08-01"},
    ]

    def make_source_tables(home_score):
        details = [match(row["match_id"], scores=(home_score, 0)) for row in registry]
        return create_dataframes(
            spark, {"match_registry": registry, "match_details": details}
        )

    extract.backfill_seasons(make_source_tables(3), warehouse)
    reloaded_df = extract.backfill_seasons(
        make_source_tables(6), warehouse, seasons=[2025]
    )
    assert rows(reloaded_df, "season", "match_id", "home_score") == [
        (2024, "old", 3),
        (2025, "new", 6),
    ]


def test_build_stores_marts_views_and_check_results(
    spark, scrambled_folder, warehouse, stop_at_commit
):
    stop_at_commit("dim_player")
    with pytest.raises(InterruptedError):
        queries.build_star_schema(spark, scrambled_folder, warehouse)
    assert "dim_player" not in warehouse

    queries.build_star_schema(spark, scrambled_folder, warehouse)
    for name in (*MARTS, "check_results"):
        expected = run_sql(statement(name), scrambled_folder)
        assert_tables_equal(warehouse[name].select(expected.column_names), expected)
    assert_tables_equal(
        spark.table("team_match_points"),
        run_sql(statement("team_match_points"), scrambled_folder),
    )

    build.build_star_schema(
        Models(create_dataframes(spark, make_input_tables())), warehouse
    )
    assert by_key(build.describe_marts(warehouse), "mart", "row_count", "key_checksum")[
        "fact_team_match"
    ] == (0, 0)


def test_failed_quality_gate_preserves_previous_mart_contents(models, warehouse):
    passing_build = build.gated_build(
        models(match_details=[match("m1", scores=(None, None))]), warehouse
    )
    assert not passing_build.failed and set(warehouse) == set(MARTS)
    assert rows(passing_build.relations.where("status != 'pass'")) == [
        ("fact_team_match", "warn", 1, True)
    ]

    unmapped_models = models(
        match_details=[match("m2", away="Unmapped")],
        player_stats=[make_appearance("p")],
    )
    failing_build = build.gated_build(unmapped_models, warehouse)
    assert failing_build.failed
    assert rows(failing_build.relations.where("status != 'pass'")) == [
        ("fact_team_match", "skipped", None, False),
        ("team_match_points", "skipped", None, False),
        ("team_match_scores", "skipped", None, False),
        ("team_match_stats", "error", 1, False),
    ]
    assert rows(warehouse["fact_team_match"], "match_id") == [("m1",)] * 2
    assert rows(warehouse["dim_player"], "player_id") == [("p",)]


def test_interrupted_season_run_recovers_on_rerun(spark, warehouse, stop_at_commit):
    tables = create_dataframes(spark, SMALL_SEASON)
    stop_at_commit("ref_rounds")
    with pytest.raises(InterruptedError):
        build.run_season(tables, warehouse, SeasonScope())
    assert not build.run_season(tables, warehouse, SeasonScope()).failed()
    assert len(warehouse) == 3 + 7 + 6 + 2
    clubs_df = build.club_summary(warehouse).drop("team_key")
    assert rows(clubs_df) == [("A Town", 1, 1, 0, 5, 2), ("B Town", 1, 0, 0, 0, 0)]
    assert rows(SeasonModels(warehouse).club_results, "team_id", "result") == [
        ("a", "W"),
        ("b", "L"),
    ]


def test_player_table_repair_is_idempotent(spark, warehouse, tmp_path):
    misnamed = {"name": "Davrin Keldersby", "team": "Bisjosfield Shrikes"}
    same_name_other_team = misnamed | {"team": "Bisjosfield"}
    players = [
        make_appearance("p1", **misnamed),
        make_appearance("p2", **same_name_other_team),
        make_appearance("p3", name=None),
    ]
    folder = write_source_files(tmp_path, {"player_stats": players})
    for _ in range(2):
        repaired_df = queries.repair_player_table(spark, folder, warehouse)
        assert by_key(repaired_df, "player_id", "name") == {
            "p1": "Davrin Kelder",
            "p2": "Davrin Keldersby",
            "p3": None,
        }


@pytest.mark.parametrize("tables", ["sample_folder", "scrambled_folder"])
def test_merge_match_files_matches_python_reference(spark, warehouse, request, tables):
    folder = request.getfixturevalue(tables)

    def get_attributes(row):
        return tuple(row[name] for name in MATCH_ATTRIBUTES)

    existing = {
        row["match_id"]: row
        for row in run_sql(statement("current_details"), folder).to_pylist()
    }
    incoming = sorted(
        read_landed_rows(folder, "match", MATCH_FILE),
        key=lambda row: (row["fetched_at"], row["path"]),
    )
    expected = {
        match_id: (*get_attributes(row), "untouched")
        for match_id, row in existing.items()
    }
    for match_id, row in {
        row["match_id"]: row
        for row in incoming
        if row["match_id"] and not row["file_row"]
    }.items():
        if match_id not in existing:
            expected[match_id] = (*get_attributes(row), "inserted")
        elif row["fetched_at"] > existing[match_id]["landed_at"]:
            action = (
                "unchanged"
                if get_attributes(row) == get_attributes(existing[match_id])
                else "updated"
            )
            expected[match_id] = (*get_attributes(row), action)

    merged_df = queries.merge_match_files(spark, folder, warehouse)
    assert by_key(merged_df, *merged_df.columns) == expected
    rerun_df = queries.merge_match_files(spark, folder, warehouse)
    assert_tables_equal(rerun_df.drop("action"), merged_df.drop("action"))


def test_merge_compares_refetched_matches_with_null_safe_equality(
    spark, warehouse, tmp_path
):
    existing = [match("same", venue_id=None), match("emptied", venue_id="ground_A")]
    files = [
        make_landed_file(
            f"match/{row['match_id']}",
            to_arrow_table("match_details", [row | {"venue_id": None}]),
        )
        for row in existing
    ]
    folder = write_source_files(
        tmp_path, {"match_details": existing, "landing_files": files}
    )
    merged_df = queries.merge_match_files(spark, folder, warehouse)
    assert rows(merged_df, "match_id", "venue_id", "action") == [
        ("emptied", None, "updated"),
        ("same", None, "unchanged"),
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "scrambled_folder"])
def test_replace_player_histories_matches_python_reference(
    spark, warehouse, request, tables
):
    folder = request.getfixturevalue(tables)
    existing = defaultdict(list)
    incoming = defaultdict(list)
    for row in run_sql(
        "SELECT player_id, match_id, tackles_made FROM player_stats", folder
    ).to_pylist():
        existing[row["player_id"]].append(row)
    for row in read_landed_rows(folder, "player", PLAYER_FILE):
        if row["player_id"] is not None and row["match_id"] is not None:
            incoming[row["player_id"]].append(row)

    expected = {}
    for player_id, final_rows in (existing | incoming).items():
        old_ids, new_ids = (
            {row["match_id"] for row in history}
            for history in (existing[player_id], final_rows)
        )
        action = (
            "untouched"
            if player_id not in incoming
            else "replaced" if old_ids else "inserted"
        )
        tackles = sum(row["tackles_made"] or 0 for row in final_rows)
        expected[player_id] = (
            action,
            len(existing[player_id]),
            len(final_rows),
            len(new_ids - old_ids),
            len(old_ids - new_ids),
            tackles,
        )

    summary_df = queries.replace_player_histories(spark, folder, warehouse)
    assert by_key(summary_df, *summary_df.columns) == expected
    first_run_df = warehouse["player_stats"]
    queries.replace_player_histories(spark, folder, warehouse)
    assert_tables_equal(warehouse["player_stats"], first_run_df)


@pytest.mark.parametrize("tables", ["sample_folder", "scrambled_folder"])
def test_incremental_fact_refresh_matches_full_rebuild(
    spark, warehouse, request, tables
):
    folder = request.getfixturevalue(tables)
    since = datetime(2026, 5, 19)
    source_names = ("match_details", "team_stats")
    snapshot_ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE landed_at < '{since}')"
        for name in source_names
    )
    stale_fact = run_sql(
        f"WITH {snapshot_ctes} FROM ({statement('fact_team_match')})", folder
    )
    rebuilt_fact = run_sql(statement("fact_team_match"), folder)
    old = defaultdict(Counter)
    new = defaultdict(Counter)
    for rows_by_match, fact in ((old, stale_fact), (new, rebuilt_fact)):
        for row in fact.to_pylist():
            rows_by_match[row["match_id"]][tuple(row.values())] += 1

    def sum_points(row_counts):
        non_null_points = [
            row[-1] for row in row_counts.elements() if row[-1] is not None
        ]
        return sum(non_null_points) if non_null_points else None

    expected = {
        key: (
            "insert" if not old[key] else "update" if new[key] else "delete",
            sum_points(old[key]),
            sum_points(new[key]),
        )
        for key in {*old, *new}
        if old[key] != new[key]
    }
    changes_df = queries.refresh_fact_changes(spark, folder, warehouse, since)
    assert by_key(changes_df, *changes_df.columns) == expected
    assert queries.refresh_fact_changes(spark, folder, warehouse, since).isEmpty()
    assert_tables_equal(warehouse[updates.FACT], rebuilt_fact)


def test_refresh_propagates_correction_to_transitively_affected_matches(
    spark, warehouse
):
    # Once the labelled match's teams change, its unlabelled copy is no longer dropped and replaces its own duplicate.
    details = [
        match("labelled", scores=(3, 0)),
        match("labelled", "C", "D", (3, 0), landed_at=timestamp_at_hour(100)),
        match("1 copy", competition_id=None),
        match("2 twin", home_team_id="another id of A"),
        match("bystander", "E", "F"),
    ]
    tables = create_dataframes(spark, make_input_tables(match_details=details))
    warehouse.replace(
        updates.FACT,
        Models(updates.tables_as_of(tables, timestamp_at_hour(50))).fact_team_match,
    )
    changes_df = updates.refresh_fact(tables, warehouse, timestamp_at_hour(50))
    assert by_key(changes_df, "match_id", "change") == {
        "labelled": "update",
        "1 copy": "insert",
        "2 twin": "delete",
    }
    assert_tables_equal(warehouse[updates.FACT], Models(tables).fact_team_match)

"""Test the CLI against a small league dataset."""

import pytest

from ruckmart.catalog import QUERIES
from ruckmart.cli import main
from ruckmart.schemas import REFERENCE_TABLES
from ruckmart.sources.reference_files import write_reference_file
from tests.building import (
    write_source_files,
    create_dataframes,
    timestamp_at_hour,
    make_input_tables,
    match,
)
from tests.comparing import rows


@pytest.fixture
def run(warehouse, tmp_path):
    source = write_source_files(
        tmp_path / "source",
        make_input_tables(match_details=[match("m1"), match("m2", "C", "Unmapped")]),
    )
    return lambda *args: main(
        [*map(str, args), "--source", source, "--warehouse", warehouse.root]
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


@pytest.mark.parametrize("command", [["check"], ["build", "--gated"]])
def test_failed_checks_return_nonzero_exit_code(run, warehouse, command):
    assert run(*command) == 1
    assert "fact_team_match" not in warehouse


def test_season_uses_provided_reference_files_and_settings(
    spark, run, warehouse, tmp_path
):
    tables = make_input_tables()
    tables["ref_team_name_mapping"].append(
        {"source_team_name": "Unmapped", "team_id": "d"}
    )
    for name, df in create_dataframes(
        spark, {name: tables[name] for name in REFERENCE_TABLES}
    ).items():
        write_reference_file(df, str(tmp_path / "csv"), name)
    (tmp_path / "settings.toml").write_text("scoring.win_points = 3")

    assert (
        run(
            "season",
            "--reference-files",
            tmp_path / "csv",
            "--settings",
            tmp_path / "settings.toml",
        )
        == 0
    )
    assert rows(warehouse["fact_team_match"], "total_points") == [
        (0,),
        (0,),
        (3,),
        (3,),
    ]
    assert run("refresh", "--since", "2025-01-01") == 2


def test_refresh_updates_registered_fact_table(spark, run, tmp_path):
    def query_points():
        return rows(
            spark.sql(
                "SELECT total_points FROM default.fact_team_match WHERE match_id = 'm1'"
            )
        )

    assert run("query", "fact_team_match", "--database", "default") == 0
    assert query_points() == [(0,), (4,)]
    write_source_files(
        tmp_path / "source",
        {
            "match_details": [
                match("m1", scores=(7, 7), landed_at=timestamp_at_hour(30))
            ]
        },
    )
    assert (
        run(
            "refresh",
            "--since",
            f"{timestamp_at_hour(32).isoformat()}+02:00",
            "--database",
            "default",
        )
        == 0
    )
    assert query_points() == [(2,), (2,)]


def test_stream_fails_fast_on_missing_source_directory(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="player_stats"):
        main(
            [
                "stream",
                "player_totals",
                "--source",
                str(tmp_path / "nowhere"),
                "--warehouse",
                warehouse.root,
            ]
        )


@pytest.mark.parametrize(
    ("command", "table", "count"),
    [
        (["extract", "--end", "2025-09-01"], "match_details", 0),
        (["backfill", "--season", 2025], "matches_by_season", 2),
        (["load-reference"], "ref_team", 6),
        (["stream", "current_matches"], "current_matches", 2),
        (["query", "head_to_head"], "result_head_to_head", 1),
    ],
)
def test_command_writes_expected_table(run, warehouse, command, table, count):
    assert run(*command) == 0
    assert warehouse[table].count() == count


def test_build_output_is_queryable_with_sql(run, capsys):
    assert run("build") == 0
    assert (
        run(
            "sql",
            "SELECT 'scored ' || count(*) FROM team_match_scores JOIN dim_team USING (team_id)",
        )
        == 0
    )
    assert "scored 2" in capsys.readouterr().out

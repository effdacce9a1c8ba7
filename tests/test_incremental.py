"""Test the cost of incremental table updates, and that jobs can share a warehouse without corrupting it."""

from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from ruckmart.catalog import QUERIES
from ruckmart.config import ScoringRules, SeasonScope, Settings
from ruckmart.jobs import build, updates, views
from ruckmart.plans.models import Models
from ruckmart.runtime import shared_folder
from ruckmart.sources.files import Folder
from ruckmart.sources.tables import SourceFolder
from ruckmart.sources.warehouse import ScopeError, Warehouse
from ruckmart.statements import statement
from tests.building import (
    make_appearance,
    write_source_files,
    create_dataframes,
    timestamp_at_hour,
    make_input_tables,
    match,
    side,
)
from tests.comparing import assert_tables_equal, rows, run_sql


def make_match_history(days):
    """Build input tables with ten matches per day, ending on `MATCH_DATE`, when `m0` is played."""
    match_ids = [f"m{index}" for index in range(10 * days)]
    dates = (
        date(2025, 10, 4) - timedelta(index // 10) for index in range(len(match_ids))
    )
    return make_input_tables(
        match_registry=[
            {"match_id": match_id, "date": str(day)}
            for match_id, day in zip(match_ids, dates)
        ],
        match_details=[
            match(match_id, *("AB" if match_id == "m0" else "CD"), (index % 10, 20))
            for index, match_id in enumerate(match_ids)
        ],
        team_stats=[
            side(match_id, club, tries=1)
            for match_id in match_ids
            for club in ("AB" if match_id == "m0" else "CD")
        ],
        player_stats=[
            make_appearance(f"p{match_id}", match_id) for match_id in match_ids
        ],
    )


CORRECTION = {
    "match_details": [match("m0", scores=(30, 20), landed_at=timestamp_at_hour(100))],
    "player_stats": [make_appearance("pm0", "later", landed_at=timestamp_at_hour(100))],
}


def collect_stage_metrics(spark, action):
    """Run the action and return the metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action):
    """Run the action and return the total shuffle records written across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that reading any of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not to be read")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("refresh_fact_changes", "m0"),
        ("stream_league_points", "m0"),
        ("stream_score_swaps", "m0"),
        ("stream_overdue_stats", "m0"),
        ("stream_dim_player", "pm0"),
    ],
)
def test_incremental_update_cost_is_independent_of_history_size(
    spark, tmp_path, set_conf, name, key
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "24k")
    options = {"since": timestamp_at_hour(50)} if name == "refresh_fact_changes" else {}
    shuffle_counts = []
    buckets = spark.sql(
        f"SELECT pmod(xxhash64(col1), 16) FROM VALUES ('{key}'), ('a'), ('b')"
    ).collect()
    affected_partitions = {"part=202510", *(f"part={bucket}" for (bucket,) in buckets)}
    for days in (40, 400):
        source, warehouse = tmp_path / f"source{days}", Warehouse(
            spark, str(tmp_path / f"warehouse{days}")
        )
        QUERIES[name](
            spark,
            write_source_files(source, make_match_history(days)),
            warehouse,
            **options,
        )
        unaffected_files = [
            file
            for file in Path(warehouse.root).glob("*/data/*/part=*/*")
            if file.parent.name not in affected_partitions
        ]
        with unreadable(unaffected_files):
            folder = write_source_files(source, CORRECTION)
            shuffle_counts.append(
                count_shuffled_rows(
                    spark, partial(QUERIES[name], spark, folder, warehouse, **options)
                )
            )
    statement_name = "fact_team_match" if options else name
    assert_tables_equal(
        warehouse[statement_name.removeprefix("stream_")],
        run_sql(statement(statement_name), source),
    )
    assert 0 < shuffle_counts[1] <= 1.2 * shuffle_counts[0] + 20


def test_postponed_match_is_removed_from_old_month_partition(spark, warehouse):
    initial_tables = create_dataframes(
        spark, make_input_tables(match_details=[match("m1")])
    )
    warehouse.replace(updates.FACT, Models(initial_tables).fact_team_match)
    details = [match("m1"), match("m1", landed_at=timestamp_at_hour(100))]
    updated_tables = create_dataframes(
        spark,
        make_input_tables(
            match_details=details,
            match_registry=[{"match_id": "m1", "date": "2026-01-10"}],
        ),
    )
    updates.refresh_fact(updated_tables, warehouse, timestamp_at_hour(50))
    assert rows(warehouse[updates.FACT], "date_key") == [(20260110,)] * 2
    assert warehouse.read_part(updates.FACT, 202510).isEmpty()


def test_season_scoped_tables_reject_unscoped_writes(spark, warehouse, tmp_path):
    details = [
        match("m1"),
        match("cup", "C", "D", competition_id="cup", landed_at=timestamp_at_hour(100)),
    ]
    tables = make_input_tables(
        match_details=details,
        team_stats=[side("m1", "A", players=["p"])],
        player_stats=[make_appearance("p")],
    )
    folder = write_source_files(tmp_path / "source", tables)
    build.run_season(
        SourceFolder(spark, folder),
        warehouse,
        SeasonScope(),
        Settings(ScoringRules(win_points=3)),
    )
    QUERIES["repair_player_table"](spark, folder, warehouse)
    files = set(Path(warehouse.root).rglob("*"))
    for name in (
        "refresh_fact_changes",
        "replace_player_histories",
        "stream_fact_team_match",
    ):
        with pytest.raises(ScopeError, match="competition 1eeade4d from 2025-08-01"):
            QUERIES[name](spark, folder, warehouse)
    assert set(Path(warehouse.root).rglob("*")) == files

    new_session = spark.newSession()
    views.ModelViews(Warehouse(new_session, warehouse.root)).attach()
    assert rows(
        new_session.sql("SELECT team_id, total_points FROM team_match_points")
    ) == [("a", 3), ("b", 0)]


def test_views_reflect_reload_without_materializing(spark, scrambled_folder, warehouse):
    def get_expected_summary(stage, name):
        feed_ctes = ", ".join(
            f"{feed} AS (FROM main.{feed} WHERE landed_at < '2026-05-19')"
            for feed in views.FEEDS
        )
        measure_by_view = {
            "stg_match_details": "home_score",
            "team_match_scores": "derived_score",
        }
        column = (measure_by_view | {"team_match_points": "total_points"}).get(
            name, "tries"
        )
        aggregates = f"count(*), count(DISTINCT match_id), count({column}), coalesce(sum({column}), 0)::DOUBLE"
        sql = (
            f"WITH {feed_ctes} " * (stage == "first")
            + f"SELECT {aggregates} FROM ({statement(name)})"
        )
        return (
            stage,
            name,
            *map(pytest.approx, rows(run_sql(sql, scrambled_folder))[0]),
        )

    summaries = rows(QUERIES["publish_model_views"](spark, scrambled_folder, warehouse))
    published_views = views.ModelViews(warehouse)
    assert summaries == [
        get_expected_summary(stage, name)
        for stage in ("first", "reloaded")
        for name in sorted(published_views)
    ]

    scratch_entries = Folder(spark, shared_folder(spark)).names()
    assert_tables_equal(
        published_views["team_match_scores"],
        run_sql(statement("team_match_scores"), scrambled_folder),
    )
    assert (
        len(summaries) == 12
        and Folder(spark, shared_folder(spark)).names() == scratch_entries
    )


def test_describe_views_scans_matches_once(spark, warehouse, tmp_path):
    tables = make_match_history(3) | {
        "team_stats": [],
        "ref_team_name_mapping": [],
        "ref_venue_team_mapping": [],
    }
    views.publish_views(
        warehouse, source=write_source_files(tmp_path / "source", tables)
    )
    stages = collect_stage_metrics(
        spark, lambda: views.describe_views(views.ModelViews(warehouse)).collect()
    )
    input_row_count = sum(len(tables[name]) for name in views.VIEW_INPUTS)
    assert sum(stage.inputRecords() for stage in stages) == input_row_count


def test_view_snapshot_prunes_unused_columns(warehouse, tmp_path, capsys):
    views.publish_views(
        warehouse, source=write_source_files(tmp_path / "source", make_match_history(1))
    )
    views.ModelViews(warehouse).snapshot(measures=["tries"])[
        "team_match_points"
    ].explain()
    [scan] = [line for line in capsys.readouterr().out.splitlines() if "Scan" in line]
    assert "total_points" in scan and not any(
        name in scan for name in ("carries", "competition_id", "source_team_id")
    )


@pytest.mark.parametrize("empty", [False, True])
def test_view_snapshot_preserves_null_keys_and_duplicates(
    spark, warehouse, tmp_path, empty
):
    incomplete_match = match("m3", None, "C", (float("nan"), None), competition_id=None)
    tables = make_input_tables(
        match_details=[
            match("m1"),
            match("m1"),
            match("m2", "C", "C"),
            incomplete_match,
            match(None),
        ],
        team_stats=[
            side("m1", "A", tries=4),
            side("m1", "A", tries=4),
            side(None, "A"),
            side("m2", "C", team_id=None),
        ],
        player_stats=[
            make_appearance("p", tries=1),
            make_appearance("p", tries=1),
            make_appearance("q", None),
        ],
    )
    tables["match_registry"] *= 2
    views.publish_views(
        warehouse,
        source=write_source_files(
            tmp_path / "source", make_input_tables() if empty else tables
        ),
    )
    published_views = views.ModelViews(warehouse)
    for name, snapshot_df in published_views.snapshot(measures=["tries"]).items():
        assert snapshot_df.isEmpty() == empty
        assert_tables_equal(
            snapshot_df, published_views[name].select(snapshot_df.columns)
        )

"""Tests that streaming tables converge to their batch SQL results regardless of arrival order or interruptions."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from ruckmart.catalog import QUERIES
from ruckmart.statements import statement
from ruckmart.streaming import matches, queries
from tests.building import (
    write_source_files,
    timestamp_at_hour,
    make_input_tables,
    match,
    side,
)
from tests.comparing import assert_tables_equal, rows, run_sql

FEEDS = ("match_details", "team_stats", "player_stats")

# Maps each query to the table whose commit the test interrupts.
STOPS = {
    "stream_current_matches": "current_matches",
    "stream_score_swaps": "score_swaps",
    "stream_overdue_stats": "overdue_stats",
    "stream_league_points": "league_points_ledger",
    "stream_fact_team_match": "fact_team_match_stats",
    "stream_player_totals": "player_totals",
    "stream_dim_player": "dim_player",
    "stream_arrival_windows": "arrival_windows",
}


@pytest.mark.parametrize("name", STOPS)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, scrambled, warehouse, tmp_path, stop_at_commit, name
):
    shuffled_feeds = {
        feed: random.Random(1).sample(scrambled[feed], len(scrambled[feed]))
        for feed in FEEDS
    }
    source_dir = write_source_files(
        tmp_path / "source",
        {table: scrambled[table] for table in scrambled.keys() - FEEDS},
    )
    for batch in range(3):
        write_source_files(
            tmp_path / "source",
            {feed: records[batch::3] for feed, records in shuffled_feeds.items()},
        )
        if batch == 1:
            stop_at_commit(STOPS[name])
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                QUERIES[name](spark, source_dir, warehouse)
        else:
            assert_tables_equal(
                QUERIES[name](spark, source_dir, warehouse),
                run_sql(statement(name), source_dir),
            )


def test_score_swap_flag_is_set_and_retracted(spark, warehouse, tmp_path):
    def process_batch(**feeds):
        source_dir = write_source_files(tmp_path / "source", feeds)
        return rows(
            queries.stream_score_swaps(spark, source_dir, warehouse), "is_score_swapped"
        )

    assert (
        process_batch(
            match_details=[match("m1", scores=(10, 20))],
            team_stats=[side("m1", "A", tries=4)],
        )
        == []
    )
    assert process_batch(team_stats=[side("m1", "B", tries=2)]) == [(True,)]
    assert process_batch(
        match_details=[match("m1", scores=(20, 10), landed_at=timestamp_at_hour(5))]
    ) == [(False,)]
    assert (
        process_batch(
            team_stats=[side("m1", "B", tries=None, landed_at=timestamp_at_hour(6))]
        )
        == []
    )


def test_club_row_is_deleted_when_correction_reassigns_its_only_match(
    spark, warehouse, tmp_path, stop_at_commit
):
    source_dir = write_source_files(
        tmp_path / "source", make_input_tables(match_details=[match("m1")])
    )

    def refresh_league_points():
        return rows(
            queries.stream_league_points(spark, source_dir, warehouse),
            "team_id",
            "league_points",
        )

    assert refresh_league_points() == [("a", 4), ("b", 0)]

    write_source_files(
        tmp_path / "source",
        {
            "match_details": [
                match("m1", "C", "B", (12, 10), landed_at=timestamp_at_hour(5))
            ]
        },
    )
    stop_at_commit("league_points_details")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        queries.stream_league_points(spark, source_dir, warehouse)
    assert refresh_league_points() == [("b", 1), ("c", 4)]


def test_missing_team_stats_trigger_alert_only_after_deadline(
    spark, warehouse, tmp_path
):
    feeds = {
        "match_details": [match("m1")],
        "team_stats": [side("m1", "A", landed_at=timestamp_at_hour(48))],
    }
    source_dir = write_source_files(tmp_path / "source", feeds)
    overdue_df = queries.stream_overdue_stats(spark, source_dir, warehouse)
    assert rows(matches.get_due_alerts(overdue_df, timestamp_at_hour(48))) == []
    assert rows(matches.get_due_alerts(overdue_df, timestamp_at_hour(49))) == [
        ("m1", "id_B", timestamp_at_hour(0), None)
    ]

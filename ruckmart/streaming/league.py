"""Live team fact and season points tables that handle corrections and superseded duplicate fixtures.

A delivery can change another match or retract its points, which a running sum can't handle. The latest details and
stats are therefore partitioned by month, and each micro-batch rebuilds the affected fixtures from only those months.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.analytics.standings import season_points
from ruckmart.config import ScoringRules
from ruckmart.functions.scoring import SCORING_MEASURES
from ruckmart.operators.joins import keep_matching, lookup, overlay
from ruckmart.operators.rows import union_by_name
from ruckmart.plans import results, staging
from ruckmart.plans.incremental import (
    Revision,
    build_revision,
    find_matches_on_affected_dates,
)
from ruckmart.runtime import run_concurrently, materialize, transient_results
from ruckmart.schemas import BY_MONTH, MATCH_ATTRIBUTES, TEAM_MEASURES
from ruckmart.sources.tables import Tables
from ruckmart.sources.warehouse import Warehouse
from ruckmart.streaming.sink import LiveTable

FACT, POINTS = "fact_team_match", "league_points"
_LEDGER_TABLE = f"{POINTS}_ledger"

_CLUB_SEASON_KEY = ("season", "team_id")
_DETAIL_COLUMNS = ("match_id", *MATCH_ATTRIBUTES, "landed_at", "file_row")


def _build_fixture_live_table(
    name: str,
    streams: tuple[DataFrame, DataFrame],
    measures: Sequence[str],
    static_tables: Tables,
    warehouse: Warehouse,
    rules: ScoringRules,
    publish: Callable[[Revision, Warehouse], None],
) -> LiveTable:
    """Build a live table that writes each micro-batch's revision with `publish`. `streams` is (details, team stats)."""
    details_table = f"{name}_details"
    stats_table = f"{name}_stats"
    stat_columns = (*staging.SIDE_KEY, *measures, "landed_at")

    @transient_results()
    def process_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        match_dates = find_matches_on_affected_dates(
            static_tables["match_registry"], batch
        )
        # Include the null partition, which holds rows that landed before the registry had a date for their match.
        date_keys = match_dates.select("date_key").union(
            match_dates.sparkSession.sql("SELECT bigint(NULL)")
        )
        new_details = batch.where(F.col("team_id").isNull()).select(*_DETAIL_COLUMNS)
        new_stats = batch.where(F.col("team_id").isNotNull()).select(*stat_columns)
        details = (
            warehouse.read_near(details_table, date_keys, like=new_details)
            .drop("date_key")
            .union(new_details)
        )
        stats = (
            warehouse.read_near(stats_table, date_keys, like=new_stats)
            .drop("date_key")
            .union(new_stats)
        )

        # Write downstream tables before their sources, so that a batch replayed after a restart still sees the old
        # rows it needs to determine what to retract.
        publish(
            build_revision(details, stats, batch, match_dates, static_tables, rules),
            warehouse,
        )

        def upsert_state(table: str, latest: DataFrame, key: Sequence[str]) -> None:
            warehouse.upsert(
                table,
                lookup(latest, match_dates.drop("date"), ["match_id"]),
                key,
                partition=BY_MONTH,
            )

        latest_details = staging.current_details(
            keep_matching(details, new_details, ["match_id"])
        )
        latest_stats = staging.current_team_stats(
            keep_matching(stats, new_stats, staging.SIDE_KEY)
        )
        run_concurrently(
            warehouse.spark,
            partial(upsert_state, details_table, latest_details, ["match_id"]),
            partial(upsert_state, stats_table, latest_stats, staging.SIDE_KEY),
        )

    deliveries = union_by_name(
        [streams[0].select(*_DETAIL_COLUMNS), streams[1].select(*stat_columns)]
    )
    return LiveTable(warehouse, name, deliveries, process_batch)


def _publish_points(revision: Revision, warehouse: Warehouse) -> None:
    """Upsert the affected clubs' season totals and the ledger of completed results, which is bucketed by club."""
    entries = results.completed_sides(revision.scored_sides)
    entries = materialize(
        entries.select(
            "match_id", *_CLUB_SEASON_KEY, "result", "bonus_points", "total_points"
        )
    )
    ledger = warehouse.read_near(_LEDGER_TABLE, revision.clubs, like=entries)
    affected_clubs = (
        keep_matching(ledger, revision.match_ids, ["match_id"])
        .union(entries)
        .select(*_CLUB_SEASON_KEY)
        .distinct()
    )
    affected_clubs = materialize(affected_clubs)
    updated_ledger = overlay(
        keep_matching(ledger, affected_clubs, _CLUB_SEASON_KEY),
        entries,
        ["match_id"],
        revision.match_ids,
    )
    bucket_expr = warehouse.by_key("team_id")
    warehouse.upsert(
        POINTS,
        season_points(updated_ledger),
        _CLUB_SEASON_KEY,
        deleted=affected_clubs,
        partition="season",
    )
    warehouse.upsert(
        _LEDGER_TABLE,
        entries,
        ["match_id"],
        deleted=revision.match_ids,
        partition=bucket_expr,
    )


def league_points(
    details: DataFrame,
    team_stats: DataFrame,
    static_tables: Tables,
    warehouse: Warehouse,
    rules: ScoringRules = ScoringRules(),
) -> LiveTable:
    """Build the `league_points` live table. `static_tables` supplies the registry, both mappings and home overrides."""
    streams = (details, team_stats)
    return _build_fixture_live_table(
        POINTS,
        streams,
        SCORING_MEASURES,
        static_tables,
        warehouse,
        rules,
        _publish_points,
    )


def _publish_fact(revision: Revision, warehouse: Warehouse) -> None:
    warehouse.upsert(
        FACT,
        results.fact_team_match(revision.scored_sides),
        ["match_id"],
        deleted=revision.match_ids,
    )


def fact_team_match(
    details: DataFrame,
    team_stats: DataFrame,
    static_tables: Tables,
    warehouse: Warehouse,
    rules: ScoringRules = ScoringRules(),
) -> LiveTable:
    """Build the `fact_team_match` live table.

    Each micro-batch is one atomic upsert, so readers see both rows of a match or neither.
    """
    warehouse.require_unscoped(FACT)
    streams = (details, team_stats)
    return _build_fixture_live_table(
        FACT,
        streams,
        tuple(TEAM_MEASURES),
        static_tables,
        warehouse,
        rules,
        _publish_fact,
    )

"""Data quality checks and audits, exposed as queries over a folder of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ruckmart.plans.models import Models
from ruckmart.quality import coverage, keys, player_feed, suites, try_bonus
from ruckmart.quality.checks import checked_columns, run_checks
from ruckmart.quality.match_rules import MATCH_RULES, union_violations
from ruckmart.quality.report import run_and_store_checks
from ruckmart.sources.tables import SourceFolder
from ruckmart.sources.warehouse import Warehouse, get_or_create_warehouse

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all checks, store the results and violations, and return status counts by layer and kind."""
    warehouse = get_or_create_warehouse(warehouse, spark)
    report = run_and_store_checks(Models.from_folder(spark, folder), warehouse)
    if report.failed():
        log.error(
            "data checks failed; see check_results and check_violations in %s",
            warehouse.root,
        )
    return report.summary()


def check_results(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all checks and return the layer, failure count and status of each."""
    return run_and_store_checks(
        Models.from_folder(spark, folder), get_or_create_warehouse(warehouse, spark)
    ).results


def check_violations(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all checks and return each violating value with its row count."""
    return run_and_store_checks(
        Models.from_folder(spark, folder), get_or_create_warehouse(warehouse, spark)
    ).violations


def check_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return check results for the manually maintained reference tables."""
    models = Models.from_folder(spark, folder)
    return run_checks(suites.reference_checks(models.settings.calendar), models)


def check_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Return check results for the match, team and player staging models."""
    return run_checks(suites.staging_checks(), Models.from_folder(spark, folder))


def check_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """Return check results for the team-match stats, scores and points models."""
    models = Models.from_folder(spark, folder)
    checks = suites.intermediate_checks(models.settings.scoring)
    return run_checks(checks, models.for_checking(checked_columns(checks)))


def check_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Return key and referential integrity check results for the star schema."""
    return run_checks(suites.mart_checks(), Models.from_folder(spark, folder))


def match_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches that violate a rule on team count, home teams or points."""
    models = Models.from_folder(spark, folder).for_checking()
    return union_violations(
        {rule: check(models) for rule, check in MATCH_RULES.items()}
    )


def duplicate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return keys that fail uniqueness checks, distinguishing exact duplicates from conflicting rows."""
    return keys.duplicate_key_violations(Models.from_folder(spark, folder))


def orphan_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign key values with their row counts."""
    return keys.orphan_key_violations(Models.from_folder(spark, folder))


def quarantine_player_rows(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split raw player rows into clean and quarantine tables, and return the quarantined rows with their reasons."""
    tables = SourceFolder(spark, folder)
    flagged_df = player_feed.with_rejection_reasons(
        tables["player_stats"], tables["match_registry"], tables["ref_position"]
    )
    quarantined_df = player_feed.quarantine(
        flagged_df, get_or_create_warehouse(warehouse, spark)
    )
    return quarantined_df.select(
        "player_id", "match_id", "team_id", "name", "position", "game_date", "reasons"
    )


def profile_player_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the source player columns to find those that are empty, constant or dominated by one value."""
    return player_feed.profile_columns(
        SourceFolder(spark, folder)["player_stats"].drop("landed_at")
    )


def sides_without_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return sides with missing team stats and the reason for each."""
    models = Models.from_folder(spark, folder)
    return coverage.sides_without_stats(
        models.fixture_records, models["team_stats"], models["player_stats"]
    )


def reconcile_team_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between a side's team stats and the sum of its player stats."""
    models = Models.from_folder(spark, folder)
    return coverage.reconcile_team_player_totals(
        models.current_team_stats, models.stg_player_stats
    )


def squad_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each squad list with the players who have stats for that match."""
    models = Models.from_folder(spark, folder)
    return coverage.squad_coverage(models.current_team_stats, models["player_stats"])


def penalty_try_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether a side's tries already include penalty tries, and whether its bonus depends on double counting."""
    models = Models.from_folder(spark, folder)
    return try_bonus.penalty_try_audit(models.scored_sides, models.settings.scoring)


def try_bonus_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each club's season points under two alternative try bonus calculations."""
    models = Models.from_folder(spark, folder)
    return try_bonus.try_bonus_variants(
        models.completed_sides, models.stg_player_stats, models.settings.scoring
    )

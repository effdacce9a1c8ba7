"""Entry points that run each batch job as a query over a folder of input tables.

Each job writes to the given `warehouse`, or by default to a new one in the cluster's shared folder. Results are read
back from the stored tables.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruckmart.config import PlayerCleaning, SeasonScope
from ruckmart.functions.dates import timestamp_literal
from ruckmart.jobs import build, extract, ingest, updates, views
from ruckmart.operators.rows import union_by_name
from ruckmart.plans import completion
from ruckmart.plans.models import Models
from ruckmart.sources.tables import SourceFolder
from ruckmart.sources.warehouse import Warehouse, get_or_create_warehouse

log = logging.getLogger(__name__)


def extract_season(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    scope: SeasonScope = SeasonScope(),
) -> DataFrame:
    """Extract one competition season into three raw tables and return a load summary."""
    return extract.extract_season(
        SourceFolder(spark, folder), get_or_create_warehouse(warehouse, spark), scope
    )


def backfill_seasons(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the matches of every competition partitioned by season, inferring the competition where it is missing."""
    return extract.backfill_seasons(
        SourceFolder(spark, folder), get_or_create_warehouse(warehouse, spark)
    )


def build_star_schema(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build, write and validate the team fact table and its five dimensions, and return a summary of the marts."""
    warehouse = get_or_create_warehouse(warehouse, spark)
    build.build_star_schema(Models.from_folder(spark, folder), warehouse)
    views.publish_views(warehouse, source=str(folder))
    return build.describe_marts(warehouse)


def gated_build(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build with data quality gates, and report which relations passed, failed or were skipped."""
    report = build.gated_build(
        Models.from_folder(spark, folder), get_or_create_warehouse(warehouse, spark)
    )
    if report.failed:
        log.error(
            "data checks failed; the marts that depend on them were not published"
        )
    return report.relations


def season_end_to_end(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    scope: SeasonScope = SeasonScope(),
) -> DataFrame:
    """Build one season's star schema from landed data, and report each club's league points."""
    warehouse = get_or_create_warehouse(warehouse, spark)
    build.run_season(SourceFolder(spark, folder), warehouse, scope)
    return build.club_summary(warehouse)


def ingest_file_status(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Decode every fetched file and record whether it was missing, unreadable, empty or valid."""
    return ingest.record_file_statuses(
        SourceFolder(spark, folder)["landing_files"],
        get_or_create_warehouse(warehouse, spark),
    )


def _ingest(
    spark: SparkSession, folder: str, kind: str, warehouse: Warehouse | None
) -> DataFrame:
    files = SourceFolder(spark, folder)["landing_files"]
    return ingest.ingest_files(
        files, kind, get_or_create_warehouse(warehouse, spark)
    ).drop("fetched_at")


def ingest_match_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the first row of each fetched match file into one typed table."""
    return _ingest(spark, folder, "match", warehouse)


def ingest_team_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the fetched team histories, including squads, into one typed table."""
    return _ingest(spark, folder, "team", warehouse)


def ingest_player_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the fetched player histories into one typed table."""
    return _ingest(spark, folder, "player", warehouse)


def repair_player_table(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    cleaning: PlayerCleaning = PlayerCleaning(),
) -> DataFrame:
    """Apply known name corrections to the raw player table in place, loading it first if it doesn't exist."""
    warehouse = get_or_create_warehouse(warehouse, spark)
    if "player_stats" not in warehouse:
        warehouse.replace("player_stats", SourceFolder(spark, folder)["player_stats"])
    return updates.repair_table(
        warehouse, "player_stats", "name", cleaning.name_repairs
    ).drop("landed_at")


def merge_match_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert newly fetched match files into the match table, loading it first if it doesn't exist."""
    tables = SourceFolder(spark, folder)
    warehouse = get_or_create_warehouse(warehouse, spark)
    if updates.MATCHES not in warehouse:
        updates.store_current_matches(tables["match_details"], warehouse)
    return updates.merge_matches(
        updates.incoming_matches(tables["landing_files"]), warehouse
    )


def replace_player_histories(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the histories of refetched players in the player table, loading it first if it doesn't exist."""
    tables = SourceFolder(spark, folder)
    warehouse = get_or_create_warehouse(warehouse, spark)
    if "player_stats" not in warehouse:
        warehouse.replace("player_stats", tables["player_stats"])
    return updates.replace_player_histories(
        updates.incoming_careers(tables["landing_files"]), warehouse
    )


def refresh_fact_changes(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    since: date = date(2026, 5, 19),
) -> DataFrame:
    """Refresh the team fact table with data landed on or after `since`, and return the changed matches.

    If the fact table doesn't exist yet, it is first built from the data landed before `since`.
    """
    tables = SourceFolder(spark, folder)
    warehouse = get_or_create_warehouse(warehouse, spark)
    if updates.FACT not in warehouse:
        warehouse.replace(
            updates.FACT, Models(updates.tables_as_of(tables, since)).fact_team_match
        )
    return updates.refresh_fact(tables, warehouse, since)


def complete_team_stats(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each side's stats, imputing missing ones from dropped duplicate matches and from player rows."""
    models = Models.from_folder(spark, folder)
    imputed_stats = completion.complete_team_stats(
        models.fixture_records, models.current_team_stats, models.stg_player_stats
    )
    return get_or_create_warehouse(warehouse, spark).replace(
        "complete_team_stats", imputed_stats
    )


def publish_model_views(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    first_load_until: date = date(2026, 5, 19),
) -> DataFrame:
    """Publish persistent views over an initial raw load, and summarize them before and after a full reload.

    The second summary is computed in a new session that is given only the warehouse path.
    """
    source = SourceFolder(spark, folder)
    warehouse = get_or_create_warehouse(warehouse, spark)
    inputs = {name: source[name] for name in views.VIEW_INPUTS}
    before_cutoff = F.col("landed_at") < timestamp_literal(first_load_until)
    warehouse.replace_all(
        inputs | {name: inputs[name].where(before_cutoff) for name in views.FEEDS}
    )
    views.publish_views(warehouse)
    initial_summary = views.describe_views(views.ModelViews(warehouse))

    warehouse.replace_all({name: inputs[name] for name in views.FEEDS})
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root)
    reopened_warehouse.replace(
        "view_summary", views.describe_views(views.ModelViews(reopened_warehouse))
    )
    summaries = {"first": initial_summary, "reloaded": warehouse["view_summary"]}
    return union_by_name(
        df.select(F.lit(stage).alias("stage"), "*") for stage, df in summaries.items()
    )

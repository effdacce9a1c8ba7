"""Query entry points that build each model from a folder of input tables.

Staging and intermediate models are also published as views. Marts are written to the given `warehouse` and read
back. If no warehouse is given, a new one is created in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from ruckmart.config import SeasonScope
from ruckmart.operators.joins import flag_matching
from ruckmart.plans import players, results
from ruckmart.plans import scope as scoping
from ruckmart.plans.models import Models
from ruckmart.runtime import materialize
from ruckmart.sources.tables import SourceFolder
from ruckmart.sources.warehouse import Warehouse, get_or_create_warehouse


def season_matches(
    spark: SparkSession, folder: str, scope: SeasonScope = SeasonScope()
) -> DataFrame:
    """Return a competition's matches for one season with registry dates, including rescued unlabelled matches."""
    tables = SourceFolder(spark, folder)
    return scoping.season_matches(
        tables["match_registry"], tables["match_details"], tables["ref_team"], scope
    )


def scope_decisions(
    spark: SparkSession, folder: str, scope: SeasonScope = SeasonScope()
) -> DataFrame:
    """Return the reason each registered match is included in or excluded from the season extract."""
    tables = SourceFolder(spark, folder)
    return scoping.scope_decisions(
        tables["match_registry"], tables["match_details"], tables["ref_team"], scope
    )


def season_team_stats(
    spark: SparkSession, folder: str, scope: SeasonScope = SeasonScope()
) -> DataFrame:
    """Return the participating teams' stats for the season's matches, with squads serialized as JSON."""
    matches = materialize(season_matches(spark, folder, scope))
    return scoping.season_team_stats(SourceFolder(spark, folder)["team_stats"], matches)


def season_roster(
    spark: SparkSession, folder: str, scope: SeasonScope = SeasonScope()
) -> DataFrame:
    """Return every player ever named in a squad by the season's teams, flagging those with player stats."""
    tables = SourceFolder(spark, folder)
    roster = scoping.distinct_roster(
        tables["team_stats"], season_matches(spark, folder, scope)
    )
    return flag_matching(roster, tables["player_stats"], ["player_id"], "has_history")


def season_player_stats(
    spark: SparkSession, folder: str, scope: SeasonScope = SeasonScope()
) -> DataFrame:
    """Return the rostered players' stats for the season's matches."""
    tables = SourceFolder(spark, folder)
    matches = materialize(season_matches(spark, folder, scope))
    roster = scoping.distinct_roster(tables["team_stats"], matches)
    return scoping.season_player_stats(tables["player_stats"], roster, matches)


def stg_match_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row for each match with a valid date, excluding unlabelled duplicates.

    Matches dropped for lacking a valid date are reported in the `unusable_registry_dates` view.
    """
    models = Models.from_folder(spark, folder)
    models.publish_view("unusable_registry_dates")
    return models.publish_view("stg_match_details")


def unusable_registry_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return registry rows with unparseable dates, whose matches are excluded from all models."""
    return Models.from_folder(spark, folder).publish_view("unusable_registry_dates")


def stg_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each side's stats and squad from its latest delivery."""
    return Models.from_folder(spark, folder).publish_view("stg_team_stats")


def stg_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return player stats with known bad rows removed and name corrections applied."""
    return Models.from_folder(spark, folder).publish_view("stg_player_stats")


def resolve_home_side(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's two clubs, the resolved home club, and the rule that determined it."""
    resolved = Models.from_folder(spark, folder).resolved_matches
    return resolved.select(
        "match_id",
        "home_slug",
        "away_slug",
        "resolved_home",
        "decided_by",
        "label_agrees",
    )


def dedupe_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Map each match record to the record retained when its fixture is deduplicated."""
    return Models.from_folder(spark, folder).fixture_records.select(
        "match_id", "kept_match_id", "is_kept", "records"
    )


def team_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return two rows per fixture, with resolved home and away flags and each side's measures."""
    return Models.from_folder(spark, folder).publish_view("team_match_stats")


def team_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each side's reported score, the score derived from its stats, and the corrected scores."""
    return Models.from_folder(spark, folder).publish_view("team_match_scores")


def team_match_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each side's match points, bonus points and total points."""
    return Models.from_folder(spark, folder).publish_view("team_match_points")


def club_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each club's completed matches with opponent, competition, season and corrected result."""
    return Models.from_folder(spark, folder).club_results.select(
        *results.CLUB_RESULT_COLUMNS
    )


def player_club_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per player spell at a club, with its date range."""
    models = Models.from_folder(spark, folder)
    return players.player_club_spells(
        models.stg_player_stats, models["ref_team_name_mapping"]
    )


def _write_mart(
    spark: SparkSession, folder: str, name: str, warehouse: Warehouse | None
) -> DataFrame:
    return get_or_create_warehouse(warehouse, spark).replace(
        name, Models.from_folder(spark, folder)[name]
    )


def fact_team_match(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the main fact table: one row per team per match, with measures, corrected scores and league points."""
    return _write_mart(spark, folder, "fact_team_match", warehouse)


def fact_player_match(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the player fact table: one row per player per match, sharing keys with the team fact and dimensions."""
    return _write_mart(spark, folder, "fact_player_match", warehouse)


def dim_player(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the player dimension, with each player's name, club and top three positions by appearance count."""
    return _write_mart(spark, folder, "dim_player", warehouse)


def dim_team(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the team dimension, with each club's surrogate key, short name and primary stadium."""
    return _write_mart(spark, folder, "dim_team", warehouse)


def dim_stadium(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the stadium dimension, with a key for each stadium."""
    return _write_mart(spark, folder, "dim_stadium", warehouse)


def dim_position(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the playing position dimension, including the Unknown member."""
    return _write_mart(spark, folder, "dim_position", warehouse)


def dim_date(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the date dimension, with the round that each day falls in."""
    return _write_mart(spark, folder, "dim_date", warehouse)

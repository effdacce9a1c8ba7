"""Entity resolution queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ruckmart.identity import clubs, persons, player_ids
from ruckmart.plans.models import Models
from ruckmart.sources.tables import SourceFolder


def infer_venue_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each venue's club from its matches and return it alongside the currently mapped club."""
    models = Models.from_folder(spark, folder)
    return clubs.infer_venue_clubs(
        models.kept_matches, models["ref_venue_team_mapping"]
    )


def suggest_team_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest mapped name for each unmapped team name."""
    tables = SourceFolder(spark, folder)
    return clubs.suggest_team_aliases(
        tables["match_details"], tables["player_stats"], tables["ref_team_name_mapping"]
    )


def team_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster source team ids into clubs by shared names."""
    return clubs.team_identity_clusters(SourceFolder(spark, folder)["match_details"])


def roster_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of source team ids whose roster overlap suggests they are the same club."""
    return clubs.roster_overlap(Models.from_folder(spark, folder).current_team_stats)


def conflated_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find player ids that appear for different teams on the same day."""
    return player_ids.conflated_player_ids(SourceFolder(spark, folder)["player_stats"])


def misfiled_player_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find appearances duplicated under another player's id, along with the correct id."""
    return player_ids.misfiled_player_rows(SourceFolder(spark, folder)["player_stats"])


def player_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster player ids into persons by shared name and team."""
    return player_ids.player_identity_clusters(
        SourceFolder(spark, folder)["player_stats"]
    )


def split_conflated_players(spark: SparkSession, folder: str) -> DataFrame:
    """Split ids shared by several people, mapping each (id, name, team) combination to a person."""
    tables = SourceFolder(spark, folder)
    return persons.split_conflated_players(
        tables["player_stats"], tables["ref_team_name_mapping"]
    )

"""Query entry points that run the analytics reports on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ruckmart.analytics import (
    form,
    player_figures,
    scouting,
    squads,
    standings,
    team_figures,
)
from ruckmart.plans.models import Models
from ruckmart.sources.tables import SourceFolder
from ruckmart.sources.warehouse import Warehouse, get_or_create_warehouse


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rank clubs by regular-season league points within each competition and season."""
    models = Models.from_folder(spark, folder)
    return standings.league_table(models.club_results, models["ref_rounds"])


def standings_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each club's cumulative points and standing after each regular-season round."""
    models = Models.from_folder(spark, folder)
    return standings.standings_by_round(models.club_results, models["ref_rounds"])


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the head-to-head record for each pair of clubs that have played each other."""
    return standings.head_to_head(Models.from_folder(spark, folder).completed_sides)


def dashboard_totals(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cube results by season, competition, club and side, and overwrite the `dashboard_totals` table."""
    totals = standings.dashboard_totals(Models.from_folder(spark, folder).club_results)
    return get_or_create_warehouse(warehouse, spark).replace("dashboard_totals", totals)


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each club's pre-match form from its previous five matches."""
    return form.team_form(Models.from_folder(spark, folder).completed_sides)


def result_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each club's longest winning, unbeaten and losing streaks, and its current streak."""
    return form.result_streaks(Models.from_folder(spark, folder).completed_sides)


def travel_and_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each side's result, rest days and travel distance."""
    models = Models.from_folder(spark, folder)
    return form.travel_and_rest(
        models.completed_sides, models["ref_team"], models["ref_stadium"]
    )


def home_away_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each club's home and away means for every measure."""
    return team_figures.home_away_splits(Models.from_folder(spark, folder).sides)


def opposition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare opponents' performance against each club with their performance against other clubs."""
    return team_figures.opposition_profile(Models.from_folder(spark, folder).sides)


def win_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how each team measure correlates with winning."""
    return team_figures.win_drivers(Models.from_folder(spark, folder).scored_sides)


def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate attack, defence and discipline statistics by player and season."""
    return player_figures.player_season_totals(
        Models.from_folder(spark, folder).stg_player_stats
    )


def player_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players per competition and season for points, tries, tackles and defenders beaten."""
    return player_figures.player_leaderboards(
        Models.from_folder(spark, folder).stg_player_stats
    )


def player_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentile ranks within each position group for players with enough observations."""
    models = Models.from_folder(spark, folder)
    return player_figures.player_percentiles(
        models.stg_player_stats, models["ref_position"]
    )


def player_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's contact load over a rolling 28-day window."""
    return player_figures.player_workload(
        Models.from_folder(spark, folder).stg_player_stats
    )


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct player counts by competition, by season and overall."""
    return player_figures.approx_distinct_players(
        SourceFolder(spark, folder)["player_stats"]
    )


def approx_position_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-match p50, p90 and p99 of each measure by position."""
    return player_figures.approx_position_benchmarks(
        Models.from_folder(spark, folder).stg_player_stats
    )


def squad_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each team's squad changes between consecutive matches."""
    models = Models.from_folder(spark, folder)
    return squads.squad_changes(models.current_team_stats, models.stg_match_details)


def teammate_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Return player pairs who share at least five squads, with their team's mean tries in those matches."""
    return squads.teammate_partnerships(
        Models.from_folder(spark, folder).current_team_stats
    )


def pack_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean weight of each side's starting forwards with its scrum and lineout success rates."""
    models = Models.from_folder(spark, folder)
    return squads.pack_profile(
        models.stg_player_stats, models.current_team_stats, models["ref_position"]
    )


def scouting_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a text report per club covering its record, form, main strength and weakness, and key players."""
    models = Models.from_folder(spark, folder)
    models.compute_once("kept_matches")
    return scouting.scouting_reports(models)

"""Rating and model queries over a folder of input tables. Models are trained on the rows before `cutoff`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ruckmart.learning import predictions, profiles, ratings
from ruckmart.plans.models import Models


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly Elo ratings for every club."""
    return ratings.elo_ratings(Models.from_folder(spark, folder).completed_sides)


def adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every club by score margin, adjusted for opponent strength."""
    return ratings.adjusted_ratings(Models.from_folder(spark, folder).completed_sides)


def predict_home_wins(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict home win probability for matches from `cutoff` on, using only results before each match day."""
    return predictions.predict_home_wins(
        Models.from_folder(spark, folder).completed_sides, cutoff
    )


def expected_tries(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 8, 1)
) -> DataFrame:
    """Return each team's expected tries, predicted from general play, alongside its actual tries."""
    return predictions.expected_tries(
        Models.from_folder(spark, folder).current_team_stats, cutoff
    )


def infer_position_group(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 8, 1)
) -> DataFrame:
    """Predict the position group of a player appearance from physique and match statistics."""
    models = Models.from_folder(spark, folder)
    return predictions.infer_position_group(
        models.stg_player_stats, models["ref_position"], cutoff
    )


def team_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster teams into four playing styles."""
    return profiles.team_style_clusters(
        Models.from_folder(spark, folder).current_team_stats
    )


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five most similar players for each player with enough matches."""
    return profiles.similar_players(Models.from_folder(spark, folder).stg_player_stats)


def unusual_team_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier scores for team rows to detect data entry errors and anomalous matches."""
    return profiles.unusual_team_rows(
        Models.from_folder(spark, folder).current_team_stats
    )

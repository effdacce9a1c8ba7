"""Query entry points that run each live table against a folder of input tables.

Each query processes the data that has landed since the last run against its `warehouse`, stops, and returns the table.
Without a warehouse, it starts with empty state in the cluster's shared scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from ruckmart.sources.tables import SourceFolder
from ruckmart.sources.warehouse import Warehouse, get_or_create_warehouse
from ruckmart.streaming import league, matches, players


def stream_current_matches(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each match's current details from new previews, results and corrections."""
    details = SourceFolder(spark, folder).stream("match_details")
    return matches.current_matches(
        details, get_or_create_warehouse(warehouse, spark)
    ).catch_up()


def stream_score_swaps(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag swapped scores once a result and both sides' stats have landed, and retract flags after corrections."""
    source = SourceFolder(spark, folder)
    details = source.stream("match_details")
    team_stats = source.stream("team_stats")
    return matches.score_swaps(
        details, team_stats, get_or_create_warehouse(warehouse, spark)
    ).catch_up()


def stream_overdue_stats(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the sides whose team stats have not landed within 48 hours of the result."""
    source = SourceFolder(spark, folder)
    details = source.stream("match_details")
    team_stats = source.stream("team_stats")
    return matches.overdue_stats(
        details, team_stats, get_or_create_warehouse(warehouse, spark)
    ).catch_up()


def stream_league_points(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each club's season points from new results and stats, handling duplicate fixtures and corrections."""
    source = SourceFolder(spark, folder)
    details = source.stream("match_details")
    team_stats = source.stream("team_stats")
    return league.league_points(
        details, team_stats, source, get_or_create_warehouse(warehouse, spark)
    ).catch_up()


def stream_fact_team_match(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the team fact table from new results and stats, handling duplicate fixtures and corrections."""
    source = SourceFolder(spark, folder)
    details = source.stream("match_details")
    team_stats = source.stream("team_stats")
    return league.fact_team_match(
        details, team_stats, source, get_or_create_warehouse(warehouse, spark)
    ).catch_up()


def stream_player_totals(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each player's running career totals, deduplicating the feed."""
    player_stats = SourceFolder(spark, folder).stream("player_stats")
    return players.player_totals(
        player_stats, get_or_create_warehouse(warehouse, spark)
    ).catch_up()


def stream_dim_player(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the player dimension as new appearances change the attribute vote counts."""
    source = SourceFolder(spark, folder)
    return players.dim_player(
        source.stream("player_stats"), source, get_or_create_warehouse(warehouse, spark)
    ).catch_up()


def stream_arrival_windows(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the player feed's volume and lateness over 7-day sliding windows."""
    player_stats = SourceFolder(spark, folder).stream("player_stats")
    return players.arrival_windows(
        player_stats, get_or_create_warehouse(warehouse, spark)
    ).catch_up()

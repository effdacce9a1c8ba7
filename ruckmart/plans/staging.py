"""Staging models: the latest version of each landed record, with registry dates applied and known errors removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import UNIDENTIFIED_PLAYER, PlayerCleaning
from ruckmart.functions.dates import date_from_key, parse_source_date
from ruckmart.functions.keys import unordered_pair
from ruckmart.operators.joins import anti_join, keep_matching, lookup
from ruckmart.operators.ranking import first_per_group
from ruckmart.operators.rows import (
    correct_values,
    exclude_rows,
    filter_not_null,
    nan_to_null,
)
from ruckmart.schemas import MATCH_ATTRIBUTES

STAGED_MATCH_COLUMNS = ("match_id", "date", *MATCH_ATTRIBUTES)
SIDE_KEY = ("match_id", "team_id")

# Natural key of a matchup: the date and both source team ids, regardless of which team is listed at home.
MATCHUP_KEY = ("date", "low_team_id", "high_team_id")


def registry_dates(registry: DataFrame) -> DataFrame:
    """Return each registered match with its authoritative `date`, which is null if it cannot be parsed."""
    return registry.select("match_id", parse_source_date(F.col("date")).alias("date"))


def invalid_registry_rows(registry: DataFrame) -> DataFrame:
    """Return registry rows with unparseable dates. All models exclude these matches until they are fixed upstream."""
    return registry.where(parse_source_date(F.col("date")).isNull())


def current_details(details: DataFrame) -> DataFrame:
    """Return the first row of each match's latest delivery."""
    return nan_to_null(
        first_per_group(details, ["match_id"], [F.desc("landed_at"), "file_row"])
    )


def apply_registry_dates(details: DataFrame, dates: DataFrame) -> DataFrame:
    """Replace the dates in `details` with those from `registry_dates`, dropping matches that have none."""
    return details.drop("date").join(filter_not_null(dates, "date"), "match_id")


def dated_matches(details: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the latest row for each match with a non-null date in `dates`."""
    return apply_registry_dates(current_details(details), dates).select(
        *STAGED_MATCH_COLUMNS
    )


def dated_matches_for_subset(details: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute `dated_matches` for a small subset of matches, joining first so that only their rows are ranked."""
    subset_details = lookup(
        details.drop("date"), filter_not_null(dates, "date"), ["match_id"], "inner"
    )
    return current_details(subset_details).select(*STAGED_MATCH_COLUMNS)


def dated_versions(details: DataFrame, dates: DataFrame) -> DataFrame:
    """Return all distinct versions, current and superseded, of each match with a non-null date in `dates`."""
    return (
        apply_registry_dates(nan_to_null(details), dates)
        .select(*STAGED_MATCH_COLUMNS)
        .distinct()
    )


def with_matchup_key(matches: DataFrame) -> DataFrame:
    """Add the `low_team_id` and `high_team_id` columns of `MATCHUP_KEY`."""
    low, high = unordered_pair(F.col("home_team_id"), F.col("away_team_id"))
    return matches.withColumns({"low_team_id": low, "high_team_id": high})


def drop_labelled_matchups(unlabelled: DataFrame, known: DataFrame) -> DataFrame:
    """Drop unlabelled matches that share a matchup key with a `known` match that has a `competition_id`."""
    labelled_matchups = with_matchup_key(filter_not_null(known, "competition_id"))
    non_duplicates = anti_join(
        with_matchup_key(unlabelled), labelled_matchups, MATCHUP_KEY, nulls_match=True
    )
    return non_duplicates.drop("low_team_id", "high_team_id")


def drop_unlabelled_duplicates(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Drop unlabelled duplicates of labelled `known` matches. Labelled rows pass through without a shuffle."""
    non_duplicates = drop_labelled_matchups(
        matches.where(F.col("competition_id").isNull()), known
    )
    return filter_not_null(matches, "competition_id").unionByName(non_duplicates)


def current_team_stats(team_stats: DataFrame) -> DataFrame:
    """Deduplicate to one row per match and source team, keeping the latest delivery."""
    return nan_to_null(first_per_group(team_stats, SIDE_KEY, [F.desc("landed_at")]))


def stg_team_stats(team_stats: DataFrame) -> DataFrame:
    """Return each side's latest delivery, retaining duplicates so that data quality checks can detect them."""
    latest = team_stats.groupBy(*SIDE_KEY).agg(F.max("landed_at").alias("landed_at"))
    return nan_to_null(keep_matching(team_stats, latest, [*SIDE_KEY, "landed_at"]))


def stg_player_stats(player_stats: DataFrame, cleaning: PlayerCleaning) -> DataFrame:
    """Remove known bad player rows and apply name corrections. Also supports streaming DataFrames."""
    valid_stats = exclude_rows(player_stats, cleaning.exclusions)
    return nan_to_null(
        correct_values(valid_stats, "name", cleaning.name_corrections).drop(
            "player_name", "landed_at"
        )
    )


def filter_known_players(player_stats: DataFrame) -> DataFrame:
    """Drop rows whose `player_id` is null or the `UNIDENTIFIED_PLAYER` placeholder."""
    return player_stats.where(F.col("player_id") != UNIDENTIFIED_PLAYER)


def with_match_day(player_stats: DataFrame) -> DataFrame:
    """Parse `game_date` into `match_day`, dropping rows without a valid date."""
    return filter_not_null(
        player_stats.withColumn("match_day", date_from_key(F.col("game_date"))),
        "match_day",
    )

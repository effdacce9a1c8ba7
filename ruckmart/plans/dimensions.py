"""Dimensions built from manually maintained reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import Calendar
from ruckmart.functions.dates import calendar_attributes, date_key
from ruckmart.functions.keys import surrogate_key
from ruckmart.functions.text import short_name
from ruckmart.operators.intervals import tag_dates
from ruckmart.schemas import REFERENCE_TABLES

PRIMARY_HOME = "Primary Home"


def dim_date(rounds: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the date dimension, tagging each day with its round. Overlapping rounds produce multiple rows per day."""
    day = F.col("date_day")
    return tag_dates(
        calendar.start, calendar.end, "date_day", rounds, ("start_date", "end_date")
    ).select(
        date_key(day).alias("date_id"),
        day,
        *(value.alias(name) for name, value in calendar_attributes(day).items()),
        "round_id",
        "season",
        "competition",
        "round_type",
    )


def dim_stadium(stadiums: DataFrame) -> DataFrame:
    """Build the stadium dimension by adding a surrogate key."""
    return stadiums.select(surrogate_key("stadium_id").alias("stadium_key"), "*")


def primary_grounds(stadiums: DataFrame) -> DataFrame:
    """Return the primary home stadiums, with `club_name` renamed to `team_name`."""
    return stadiums.where(F.col("venue_type") == PRIMARY_HOME).withColumnRenamed(
        "club_name", "team_name"
    )


def dim_team(teams: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Add each team's surrogate key, short name and home stadium. A team with two primary stadiums has two rows."""
    home_stadiums = primary_grounds(stadiums).select(
        "team_name", surrogate_key("stadium_id").alias("home_stadium_key")
    )
    attributes = [
        name
        for name in teams.columns
        if name not in ("team_id", "team_name", "source_team_id")
    ]
    return teams.join(home_stadiums, "team_name", "left").select(
        surrogate_key("team_id").alias("team_key"),
        "team_id",
        "team_name",
        short_name(F.col("team_name")).alias("team_name_short"),
        *attributes,
        "home_stadium_key",
    )


def dim_position(positions: DataFrame) -> DataFrame:
    """Build the position dimension on its natural key, including the Unknown member."""
    return positions.select(*REFERENCE_TABLES["ref_position"].names)


def positions_by_name(positions: DataFrame) -> DataFrame:
    """Deduplicate positions by name, keeping the lowest `position_id` and its `position_group`."""
    return positions.groupBy("position").agg(
        F.min("position_id").alias("position_id"),
        F.min_by("position_group", "position_id").alias("position_group"),
    )

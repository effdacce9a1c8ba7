"""Column expressions for matchday squads: arrays of player ids that may contain nulls and duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ruckmart.config import UNIDENTIFIED_PLAYER


def named_players(squad: Column) -> Column:
    """Return the distinct non-null player ids in a squad."""
    return F.array_except(squad, F.array(F.lit(None).cast("string")))


def identified_players(squad: Column) -> Column:
    """Return the distinct non-null player ids in a squad, excluding `UNIDENTIFIED_PLAYER`."""
    return F.array_except(squad, F.array(F.lit(None), F.lit(UNIDENTIFIED_PLAYER)))


def squad_to_json(squad: Column) -> Column:
    """Serialize a squad to compact JSON, preserving order, nulls and duplicates. A null squad stays null."""
    return F.to_json(squad)

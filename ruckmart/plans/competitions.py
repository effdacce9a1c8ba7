"""Impute the competition of unlabelled matches across all competitions and seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.dates import season_of
from ruckmart.operators.joins import lookup
from ruckmart.operators.ranking import first_per_group
from ruckmart.operators.rows import filter_not_null
from ruckmart.plans.staging import drop_labelled_matchups
from ruckmart.schemas import MATCH_ATTRIBUTES

_PAIRING_KEY = ("season", "home_team_id", "away_team_id")


def _infer_competitions(pairings: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each pairing, select the teams' shared competition with the most combined appearances that season."""
    sides = labelled.select(
        "season",
        "competition_id",
        F.explode(F.array("home_team_id", "away_team_id")).alias("id"),
    )
    appearances = (
        filter_not_null(sides, *sides.columns)
        .groupBy(*sides.columns)
        .agg(F.count("*").alias("places"))
    )

    # A catch-all id may appear in every competition, so join on the team with fewer matches to limit fan-out.
    match_counts = appearances.groupBy("season", "id").agg(
        F.sum("places").alias("played")
    )
    for side in ("home", "away"):
        side_counts = match_counts.withColumnRenamed("played", f"{side}_played")
        pairings = lookup(
            pairings,
            side_counts,
            {"season": "season", f"{side}_team_id": "id"},
            "inner",
        )
    pairings = pairings.selectExpr(
        *_PAIRING_KEY,
        "if(home_played <= away_played, home_team_id, away_team_id) AS id",
        "if(home_played <= away_played, away_team_id, home_team_id) AS other_id",
    )

    candidates = lookup(
        pairings.join(appearances, ["season", "id"]),
        appearances.withColumnRenamed("places", "other_places"),
        {"season": "season", "other_id": "id", "competition_id": "competition_id"},
        "inner",
    )
    order = (F.col("places") + F.col("other_places")).desc()
    return first_per_group(candidates, _PAIRING_KEY, [order, "competition_id"]).select(
        *_PAIRING_KEY, "competition_id"
    )


def impute_missing_competitions(dated: DataFrame) -> DataFrame:
    """Return unlabelled matches whose teams share a competition that season, with its id as `rescued_by`.

    `dated` is read several times and should be materialized.
    """
    matches = dated.withColumn("season", season_of(F.col("date")))
    unlabelled = matches.where(F.col("competition_id").isNull())
    pairings = unlabelled.select(*_PAIRING_KEY).distinct()
    inferred = _infer_competitions(pairings, filter_not_null(matches, "competition_id"))
    return lookup(
        unlabelled,
        inferred.withColumnRenamed("competition_id", "rescued_by"),
        _PAIRING_KEY,
        "inner",
    )


def matches_by_season(dated: DataFrame) -> DataFrame:
    """Return staged matches with a known or imputed competition, adding `season` and the imputation flag `rescued`."""
    labelled = filter_not_null(dated, "competition_id").withColumn(
        "season", season_of(F.col("date"))
    )
    names = labelled.groupBy("season", "competition_id").agg(
        F.min("competition").alias("competition")
    )
    imputed = drop_labelled_matchups(impute_missing_competitions(dated), dated).drop(
        "competition_id", "competition"
    )
    imputed = lookup(
        imputed.withColumnRenamed("rescued_by", "competition_id"),
        names,
        ["season", "competition_id"],
    )
    return (
        labelled.withColumn("rescued", F.lit(False))
        .unionByName(imputed.withColumn("rescued", F.lit(True)))
        .select("match_id", "season", "date", *MATCH_ATTRIBUTES, "rescued")
    )

"""Build fixtures from match records: resolve team aliases, determine the home team and deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.dates import date_key
from ruckmart.functions.keys import known_unordered_pair
from ruckmart.operators.joins import lookup, lookup_roles
from ruckmart.operators.ranking import first_per_group
from ruckmart.schemas import TEAM_MEASURES
from ruckmart.sources.tables import Tables

# Deduplication key: records that match on these columns (null-safe) describe the same fixture.
FIXTURE_KEY = ("date", "low_slug", "high_slug", "low_score", "high_score")


def resolve_aliases(matches: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Add `home_slug` and `away_slug`. Names with no exact match in the mapping get a null slug."""
    roles = {"home_team": "home_slug", "away_team": "away_slug"}
    return lookup_roles(matches, name_mapping, "source_team_name", "team_id", roles)


def lookup_home_candidates(
    matches: DataFrame, venues: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Add `confirmed_home` (the manual override) and `venue_club` (the venue's usual home team)."""
    with_overrides = matches.join(
        overrides.withColumnRenamed("team_id", "confirmed_home"), "match_id", "left"
    )
    return lookup(
        with_overrides, venues.withColumnRenamed("team_id", "venue_club"), ["venue_id"]
    )


def _is_resolved_home(slug: Column) -> Column:
    return F.coalesce(slug == F.col("resolved_home"), F.lit(False))


def resolve_home(matches: DataFrame, tables: Tables) -> DataFrame:
    """Replace team names with slugs and resolve the home team, since the source label is often wrong.

    Precedence is the manual override, then the venue's usual team if it is playing, then the source label.
    """
    candidates = lookup_home_candidates(
        matches,
        tables["ref_venue_team_mapping"],
        tables["ref_match_home_team_override"],
    )
    venue_home = F.when(
        F.col("venue_club").isin(F.col("home_slug"), F.col("away_slug")),
        F.col("venue_club"),
    )
    decided_by = (
        F.when(F.col("confirmed_home").isNotNull(), "override")
        .when(venue_home.isNotNull(), "venue")
        .otherwise("label")
    )
    return (
        resolve_aliases(candidates, tables["ref_team_name_mapping"])
        .withColumn(
            "resolved_home", F.coalesce("confirmed_home", venue_home, "home_slug")
        )
        .withColumns(
            {
                "decided_by": decided_by,
                "label_agrees": _is_resolved_home(F.col("home_slug")),
            }
        )
        .drop("confirmed_home", "venue_club", "home_team", "away_team", "competition")
    )


def with_fixture_key(resolved: DataFrame) -> DataFrame:
    """Add the `FIXTURE_KEY` columns: both slugs and both rounded scores, independent of home/away order."""
    slugs = known_unordered_pair(F.col("home_slug"), F.col("away_slug"))
    scores = known_unordered_pair(F.round("home_score"), F.round("away_score"))
    return resolved.withColumns(dict(zip(FIXTURE_KEY[1:], (*slugs, *scores))))


def dedupe_fixtures(resolved: DataFrame) -> DataFrame:
    """Keep one record per fixture, preferring a correct home label and then the lowest id.

    A duplicate with swapped team names assigns each score to the wrong team; its incorrect home label identifies it.
    """
    deduplicated = first_per_group(
        with_fixture_key(resolved), FIXTURE_KEY, [F.desc("label_agrees"), "match_id"]
    )
    return deduplicated.drop(*FIXTURE_KEY[1:])


def fixture_records(resolved: DataFrame) -> DataFrame:
    """Tag each record with the match id that `dedupe_fixtures` keeps for its fixture. Reads `resolved` twice."""
    records = with_fixture_key(resolved)
    fixtures = records.groupBy(*FIXTURE_KEY).agg(
        F.min(F.struct(~F.col("label_agrees"), "match_id"))["match_id"].alias(
            "kept_match_id"
        ),
        F.count("*").alias("records"),
    )
    joined = lookup(records, fixtures, FIXTURE_KEY, "inner", nulls_match=True)
    return joined.withColumn("is_kept", F.col("match_id") == F.col("kept_match_id"))


def unpivot_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each resolved match into two rows. `side` is the source label; `at_home` is the resolved home flag."""
    listed_at_home = F.col("side") == "home"

    def get_side_column(suffix: str) -> Column:
        return F.when(listed_at_home, F.col(f"home_{suffix}")).otherwise(
            F.col(f"away_{suffix}")
        )

    opponent = F.when(listed_at_home, F.col("away_slug")).otherwise(F.col("home_slug"))
    return matches.withColumn("side", F.explode(F.lit(["home", "away"]))).select(
        "match_id",
        F.col("date").cast("date").alias("match_day"),
        "kickoff_time",
        "competition_id",
        "side",
        get_side_column("team_id").alias("source_team_id"),
        get_side_column("slug").alias("team_id"),
        get_side_column("score").alias("reported_score"),
        _is_resolved_home(get_side_column("slug")).alias("at_home"),
        opponent.alias("opponent_id"),
        _is_resolved_home(opponent).alias("opponent_at_home"),
    )


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the team measure columns in `df`."""
    return [name for name in df.columns if name in TEAM_MEASURES]


def attach_team_stats(sides: DataFrame, current_stats: DataFrame) -> DataFrame:
    """Left join team measures on match id and source team id, keeping sides that have no stats."""
    stats = current_stats.selectExpr(
        "match_id", "team_id AS source_team_id", *get_measure_columns(current_stats)
    )
    return sides.join(stats, ["match_id", "source_team_id"], "left")


def side_context_columns() -> list[Column]:
    """Return a side's published match context columns: date key, kickoff time and the `Y`/`N` home and away flags."""
    return [
        date_key(F.col("match_day")).alias("date_key"),
        F.col("kickoff_time"),
        F.when(F.col("at_home"), "Y").otherwise("N").alias("is_home"),
        F.when(F.col("at_home"), "N").otherwise("Y").alias("is_away"),
    ]


def team_match_stats(sides: DataFrame) -> DataFrame:
    """Return one row per team per match, with the reported score and team measures."""
    day, kickoff, is_home, is_away = side_context_columns()
    score = F.col("reported_score").alias("team_score")
    return sides.select(
        "team_id",
        "match_id",
        day,
        kickoff,
        score,
        is_home,
        is_away,
        *get_measure_columns(sides),
    )

"""Filter the source data to a single competition and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import SeasonScope
from ruckmart.functions.squads import named_players, squad_to_json
from ruckmart.operators.joins import flag_matching, keep_matching
from ruckmart.operators.rows import filter_not_null, in_date_window, nan_to_null
from ruckmart.plans import staging
from ruckmart.runtime import materialize
from ruckmart.schemas import PLAYER_FILE, TEAM_FILE


def dates_in_window(registry: DataFrame, scope: SeasonScope) -> DataFrame:
    """Return the registered matches dated within the season, across all competitions."""
    return staging.registry_dates(registry).where(
        in_date_window("date", scope.start, scope.end)
    )


def distinct_participants(matches: DataFrame) -> DataFrame:
    """Return the distinct source `team_id` values of the home and away teams."""
    sides = matches.select(
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    )
    return filter_not_null(sides, "team_id").distinct()


def _classify_unlabelled(
    candidates: DataFrame, teams: DataFrame, scope: SeasonScope
) -> DataFrame:
    """Return the candidates with a null `competition_id`, adding a `decision` on whether each is in scope.

    A match is in scope (`rescued`) if both clubs are in `teams` and play in the competition, unless it duplicates a
    labelled match.
    """
    labelled = candidates.where(F.col("competition_id") == scope.competition_id)
    member_teams = keep_matching(
        distinct_participants(labelled), teams, {"team_id": "source_team_id"}
    )
    unlabelled = staging.with_matchup_key(
        candidates.where(F.col("competition_id").isNull())
    )
    unlabelled = flag_matching(
        unlabelled, member_teams, {"home_team_id": "team_id"}, "home_is_member"
    )
    unlabelled = flag_matching(
        unlabelled, member_teams, {"away_team_id": "team_id"}, "away_is_member"
    )
    unlabelled = flag_matching(
        unlabelled, staging.with_matchup_key(labelled), staging.MATCHUP_KEY, "is_twin"
    )
    return unlabelled.withColumn(
        "decision",
        F.when(~F.col("home_is_member") | ~F.col("away_is_member"), "not_members")
        .when(F.col("is_twin"), "twin_of_labelled")
        .otherwise("rescued"),
    )


def impute_competition(
    rescued: DataFrame, labelled: DataFrame, scope: SeasonScope
) -> DataFrame:
    """Set the competition id and name on rescued matches, using the minimum name among the labelled matches."""
    competition_name = labelled.agg(F.min("competition")).scalar()
    return rescued.withColumns(
        {"competition_id": F.lit(scope.competition_id), "competition": competition_name}
    )


def season_matches(
    registry: DataFrame, details: DataFrame, teams: DataFrame, scope: SeasonScope
) -> DataFrame:
    """Return the competition's matches for the season, including unlabelled matches inferred to belong to it."""
    in_competition = F.col("competition_id") == scope.competition_id
    candidates = staging.dated_matches_for_subset(
        details, dates_in_window(registry, scope)
    )
    candidates = materialize(
        candidates.where(in_competition | F.col("competition_id").isNull())
    )
    labelled = candidates.where(in_competition)
    rescued = _classify_unlabelled(candidates, teams, scope).where(
        F.col("decision") == "rescued"
    )
    rescued = impute_competition(rescued, labelled, scope).select(
        *staging.STAGED_MATCH_COLUMNS
    )
    return labelled.withColumn("rescued", F.lit(False)).unionByName(
        rescued.withColumn("rescued", F.lit(True))
    )


def scope_decisions(
    registry: DataFrame, details: DataFrame, teams: DataFrame, scope: SeasonScope
) -> DataFrame:
    """Return every registered match with the reason `season_matches` includes or excludes it.

    Included matches are `labelled` or `rescued`. Excluded matches get the first applicable reason: `bad_date`,
    `outside_window`, `no_details`, `other_competition`, `not_members` or `twin_of_labelled`.
    """
    candidates = staging.dated_matches_for_subset(
        details, dates_in_window(registry, scope)
    )
    candidates = materialize(
        candidates.select(
            "match_id", "date", "competition_id", "home_team_id", "away_team_id"
        )
    )
    label_decision = F.when(
        F.col("competition_id") == scope.competition_id, "labelled"
    ).otherwise("other_competition")
    classified = (
        filter_not_null(candidates, "competition_id")
        .select("match_id", label_decision.alias("decision"))
        .unionByName(
            _classify_unlabelled(candidates, teams, scope).select(
                "match_id", "decision"
            )
        )
    )
    decision = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(~in_date_window("date", scope.start, scope.end), "outside_window")
        .otherwise(F.coalesce("decision", F.lit("no_details")))
    )
    return (
        staging.registry_dates(registry)
        .join(classified, "match_id", "left")
        .withColumn("decision", decision)
    )


def filter_to_matches(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Filter team or player stats to the given matches."""
    return keep_matching(stats, matches, ["match_id"])


def season_team_stats(team_stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the participating teams' latest stats for the matches, with squads serialized as JSON."""
    season_stats = keep_matching(
        filter_to_matches(team_stats, matches),
        distinct_participants(matches),
        ["team_id"],
    )
    latest = staging.stg_team_stats(season_stats).select(*TEAM_FILE.names)
    return latest.withColumn("players", squad_to_json(F.col("players")))


def distinct_roster(team_stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every player ever named in a participating team's squad, with their squad count as `squads`.

    The source has team stats for only some matches, so using only this season's squads would miss regular players.
    """
    history = staging.current_team_stats(
        keep_matching(team_stats, distinct_participants(matches), ["team_id"])
    )
    squad_players = history.select(
        F.explode(named_players(F.col("players"))).alias("player_id")
    )
    return squad_players.groupBy("player_id").agg(F.count("*").alias("squads"))


def season_player_stats(
    player_stats: DataFrame, roster: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the rostered players' stats for the matches, including duplicates."""
    season_stats = keep_matching(
        filter_to_matches(player_stats, matches), roster, ["player_id"]
    )
    return nan_to_null(season_stats.select(*PLAYER_FILE.names))

"""Find the fixtures affected by new batches so that an incremental refresh rebuilds only those.

A change to a match propagates at most two steps. It can drop or restore an unlabelled duplicate of the same
matchup, and either record can then supersede or restore another record of the same fixture. Both steps are limited
to the match date, which comes from the registry and doesn't change between batches.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import ScoringRules
from ruckmart.functions.dates import date_key
from ruckmart.operators.joins import keep_matching
from ruckmart.plans import fixtures, results, staging
from ruckmart.plans.fixtures import FIXTURE_KEY, with_fixture_key
from ruckmart.plans.staging import MATCHUP_KEY, with_matchup_key
from ruckmart.runtime import materialize
from ruckmart.sources.tables import Tables


class Revision(NamedTuple):
    """A change set that replaces the stored rows for `match_ids` with rows derived from `scored_sides`.

    `clubs` holds the `team_id` of every team in these matches, before or after the change.
    """

    match_ids: DataFrame
    clubs: DataFrame
    scored_sides: DataFrame


def find_matches_on_affected_dates(
    registry: DataFrame, changed: DataFrame
) -> DataFrame:
    """Materialize `match_id`, `date` and `date_key` for all matches that share a date with a match in `changed`."""
    dates = staging.registry_dates(registry).withColumn(
        "date_key", date_key(F.col("date"))
    )
    # Safe to collect: the result is bounded by the number of calendar days.
    days = (
        keep_matching(dates, changed, ["match_id"])
        .select("date_key")
        .dropna()
        .distinct()
        .collect()
    )
    return materialize(dates.where(F.col("date_key").isin([day for (day,) in days])))


def _find_affected_records(same_day: DataFrame, versions: DataFrame) -> DataFrame:
    """Return current records whose deduplication may depend on the changed matches' old or new `versions`."""
    matchups = keep_matching(
        with_matchup_key(same_day),
        with_matchup_key(versions),
        MATCHUP_KEY,
        nulls_match=True,
    )
    fixture_keys = (
        with_fixture_key(versions)
        .select(*FIXTURE_KEY)
        .union(with_fixture_key(matchups).select(*FIXTURE_KEY))
    )
    return keep_matching(
        with_fixture_key(same_day), fixture_keys, FIXTURE_KEY, nulls_match=True
    )


def build_revision(
    details: DataFrame,
    team_stats: DataFrame,
    changed: DataFrame,
    dates: DataFrame,
    tables: Tables,
    rules: ScoringRules,
) -> Revision:
    """Rebuild all rows that depend on the `match_id` values in `changed`.

    `dates` is the output of `find_matches_on_affected_dates` for `changed`. `details` and `team_stats` must contain
    both the new batches and the previously current rows, at least for those dates. They are only scanned, and are
    filtered to the relevant matches before any shuffle. `tables` provides both mappings and the home overrides.
    """
    versions = staging.dated_versions(
        details, keep_matching(dates, changed, ["match_id"])
    )
    versions = materialize(fixtures.resolve_home(versions, tables))
    same_day = materialize(
        fixtures.resolve_home(staging.dated_matches_for_subset(details, dates), tables)
    )
    affected = materialize(_find_affected_records(same_day, versions))

    deduplicated = fixtures.dedupe_fixtures(
        staging.drop_unlabelled_duplicates(affected, known=same_day)
    )
    stats = staging.current_team_stats(
        keep_matching(team_stats, affected, ["match_id"])
    )
    sides = fixtures.attach_team_stats(fixtures.unpivot_sides(deduplicated), stats)
    team_id = F.explode(F.array("home_slug", "away_slug")).alias("team_id")
    clubs = affected.select(team_id).union(versions.select(team_id))
    return Revision(
        affected.select("match_id"), clubs, results.score_sides(sides, rules)
    )

"""Match-level live tables: current details, swapped scores and overdue stats."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.config import ScoringRules
from ruckmart.functions import scoring
from ruckmart.functions.dates import timestamp_literal
from ruckmart.operators.joins import keep_matching, lookup
from ruckmart.operators.rows import (
    drop_duplicate_rows,
    filter_not_null,
    nan_to_null,
    union_by_name,
)
from ruckmart.plans.staging import SIDE_KEY
from ruckmart.schemas import MATCH_ATTRIBUTES
from ruckmart.sources.warehouse import Warehouse
from ruckmart.streaming.sink import LiveTable, build_upsert_table

STATS_DEADLINE = timedelta(hours=48)


def _latest_delivery_values(*columns: str) -> Column:
    """Return an aggregate that selects `columns` from the first row of each group's latest delivery."""
    sort_key = F.when(
        F.col("landed_at").isNotNull(), F.struct("landed_at", -F.col("file_row"))
    )
    return F.max_by(F.struct(*columns), sort_key).alias("chosen")


def current_matches(details: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Build the `current_matches` live table: the latest record and delivery count for each match."""
    deliveries = drop_duplicate_rows(
        details.select("match_id", F.col("landed_at").alias("delivery"))
    )
    changes = (
        union_by_name([nan_to_null(details), deliveries])
        .groupBy("match_id")
        .agg(
            _latest_delivery_values(*MATCH_ATTRIBUTES, "landed_at"),
            F.count("delivery").alias("deliveries"),
        )
        .select("match_id", "chosen.*", "deliveries")
    )
    return build_upsert_table(warehouse, "current_matches", changes, ["match_id"])


def _build_match_join_table(
    warehouse: Warehouse,
    name: str,
    entries: DataFrame,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
) -> LiveTable:
    """Build a live table that applies `transform` to a match's row and its team rows whenever any of them changes.

    A stream-stream join can't retract rows, so `entries` is a single aggregate of both streams by `match_id` and
    `team_id`, with a null `team_id` for the match-level row. The state table is bucketed by match, so each micro-batch
    recomputes the affected matches from only their buckets.
    """
    state_table = f"{name}_entries"
    bucket_expr = warehouse.by_key("match_id")

    def process_batch(batch: DataFrame) -> None:
        upserted = warehouse.upsert(state_table, batch, SIDE_KEY, partition=bucket_expr)
        state = keep_matching(
            warehouse.read_near(state_table, upserted), upserted, ["match_id"]
        )
        rows = transform(
            state.where(F.col("team_id").isNull()).drop("team_id"),
            filter_not_null(state, "team_id"),
        )
        warehouse.upsert(
            name,
            rows,
            ["match_id"],
            deleted=upserted.select("match_id").distinct(),
            partition=bucket_expr,
        )

    return LiveTable(
        warehouse, name, entries.select(*SIDE_KEY, "chosen.*"), process_batch
    )


def _compare_scores(
    matches: DataFrame, teams: DataFrame, rules: ScoringRules
) -> DataFrame:
    for side in ("home", "away"):
        derived_scores = teams.select(
            *SIDE_KEY, F.col("derived").alias(f"{side}_derived")
        )
        matches = lookup(
            matches,
            derived_scores,
            {"match_id": "match_id", f"{side}_team_id": "team_id"},
            "inner",
        )
    reported_cols = ("home_score", "away_score")
    derived_cols = ("home_derived", "away_derived")
    is_swapped = scoring.detect_score_swap(reported_cols, derived_cols, rules).alias(
        "is_score_swapped"
    )
    return filter_not_null(matches, *reported_cols, *derived_cols).select(
        "match_id", *reported_cols, *derived_cols, is_swapped
    )


def score_swaps(
    details: DataFrame,
    team_stats: DataFrame,
    warehouse: Warehouse,
    rules: ScoringRules = ScoringRules(),
) -> LiveTable:
    """Build the `score_swaps` live table: each match with a result and both sides' stats, with a score swap flag."""
    reported_cols = ("home_team_id", "away_team_id", "home_score", "away_score")
    deliveries = union_by_name(
        [
            nan_to_null(
                details.select("match_id", "landed_at", "file_row", *reported_cols)
            ),
            team_stats.select(
                *SIDE_KEY, "landed_at", scoring.derive_score(rules).alias("derived")
            ),
        ]
    )
    entries = deliveries.groupBy(*SIDE_KEY).agg(
        _latest_delivery_values(*reported_cols, "derived")
    )
    return _build_match_join_table(
        warehouse, "score_swaps", entries, partial(_compare_scores, rules=rules)
    )


def _find_overdue_sides(matches: DataFrame, teams: DataFrame) -> DataFrame:
    team_ids = F.array_distinct(
        F.array_compact(F.array("home_team_id", "away_team_id"))
    )
    expected_sides = matches.select(
        "match_id",
        F.explode(team_ids).alias("team_id"),
        F.col("landed_at").alias("result_at"),
    )
    sides = lookup(
        expected_sides,
        teams.select(*SIDE_KEY, F.col("landed_at").alias("stats_at")),
        SIDE_KEY,
    )
    return sides.where(
        F.col("stats_at").isNull()
        | (F.col("stats_at") > F.col("result_at") + STATS_DEADLINE)
    )


def overdue_stats(
    details: DataFrame, team_stats: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Build the `overdue_stats` live table.

    It lists each side whose stats are missing or landed more than 48 hours after the first result. While the streams
    are running, use `get_due_alerts` to exclude sides whose deadline hasn't passed.
    """
    team_id_cols = ("home_team_id", "away_team_id")
    results = filter_not_null(nan_to_null(details), "home_score", "away_score")
    deliveries = union_by_name(
        [
            results.select("match_id", "landed_at", "file_row", *team_id_cols),
            team_stats.select(*SIDE_KEY, "landed_at"),
        ]
    )
    entries = deliveries.groupBy(*SIDE_KEY).agg(
        F.min(F.struct("landed_at", "file_row", *team_id_cols)).alias("chosen")
    )
    return _build_match_join_table(
        warehouse, "overdue_stats", entries, _find_overdue_sides
    )


def get_due_alerts(overdue: DataFrame, now: date) -> DataFrame:
    """Return the `overdue_stats` rows whose deadline has passed as of `now`."""
    return overdue.where(F.col("result_at") + STATS_DEADLINE < timestamp_literal(now))

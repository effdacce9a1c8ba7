"""Consistency checks across both sides of a match.

Each check returns the violating matches with the `observed` value, and the `row_count` and `values` of the rows
involved.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.config import ScoringRules
from ruckmart.functions import scoring
from ruckmart.operators.joins import keep_matching, lookup
from ruckmart.operators.rows import union_by_name
from ruckmart.plans.models import Models
from ruckmart.runtime import materialize
from ruckmart.sources.warehouse import Warehouse

POINTS_COLUMNS = (
    "match_points",
    "losing_bonus_point",
    "try_bonus_point",
    "total_points",
)
SCORE_COLUMNS = ("team_score", "opponent_score")


def _aggregate_per_match(
    df: DataFrame, observed: Column, report_columns: Sequence[str]
) -> DataFrame:
    """Aggregate by match, reporting the min and max rows as JSON. This covers all rows unless there are over two."""
    report_columns = [
        name for name in ("team_key", "team_id", *report_columns) if name in df.columns
    ]
    min_max_rows = F.array_distinct(
        F.array(F.min(F.struct(*report_columns)), F.max(F.struct(*report_columns)))
    )
    values = F.transform(
        min_max_rows, lambda row: F.to_json(row, {"ignoreNullFields": "false"})
    )
    return df.groupBy("match_id").agg(
        observed.alias("observed"),
        F.count("*").alias("row_count"),
        values.alias("values"),
    )


def _find_violating_matches(
    df: DataFrame, observed: Column, expected: int, *report_columns: str
) -> DataFrame:
    return _aggregate_per_match(df, observed, report_columns).where(
        F.col("observed") != expected
    )


def _violates_score_rule(rules: ScoringRules) -> Column:
    return F.col("match_points") != scoring.match_points(
        F.col("team_score"), F.col("opponent_score"), rules
    )


def _violates_bonus_rule(rules: ScoringRules) -> Column:
    has_invalid_losing_bonus = (F.col("losing_bonus_point") == 1) & (
        F.col("match_points") != rules.loss_points
    )
    total = F.col("total_points")
    return (
        has_invalid_losing_bonus
        | (total != scoring.total_points())
        | (total > rules.win_points + 1)
    )


def check_two_teams(df: DataFrame) -> DataFrame:
    """Check that each match has exactly two rows."""
    return _find_violating_matches(df, F.count("*"), 2)


def check_one_home_team(stats: DataFrame) -> DataFrame:
    """Check that each match has exactly one home team."""
    return _find_violating_matches(
        stats, F.count_if(F.col("is_home") == "Y"), 1, "is_home"
    )


def check_points_pair_sum(points: DataFrame, rules: ScoringRules) -> DataFrame:
    """Check that both sides' match points sum to the total for a win and a loss, or for two draws."""
    win_loss_total = rules.win_points + rules.loss_points
    win_loss_mismatches = _find_violating_matches(
        points, F.sum("match_points"), win_loss_total, "match_points"
    )
    return win_loss_mismatches.where(F.col("observed") != 2 * rules.draw_points)


def check_points_follow_scores(
    points: DataFrame, scores: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Check that match points are consistent with the corrected scores."""
    violations = points.join(scores, ["match_id", "team_id"]).where(
        _violates_score_rule(rules)
    )
    return _aggregate_per_match(
        violations, F.count("*"), (*SCORE_COLUMNS, "match_points")
    )


def check_bonus_points(points: DataFrame, rules: ScoringRules) -> DataFrame:
    """Check that only losing teams get a losing bonus and that total points are valid.

    A total must equal the sum of its components and must not exceed the points for a win with a try bonus.
    """
    return _aggregate_per_match(
        points.where(_violates_bonus_rule(rules)), F.count("*"), POINTS_COLUMNS
    )


def union_violations(violations: Mapping[str, DataFrame]) -> DataFrame:
    """Union the violations of several rules into one DataFrame of `rule`, `match_id` and `observed`."""
    rule_dfs = (
        df.select(F.lit(rule).alias("rule"), "match_id", "observed")
        for rule, df in violations.items()
    )
    return union_by_name(rule_dfs)


def audit_points(
    points: DataFrame, scores: DataFrame, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Find missing rows and inconsistent points in a manually edited points table."""
    return union_violations(
        {
            "two_teams": check_two_teams(points),
            "pair_sum": check_points_pair_sum(points, rules),
            "follows_scores": check_points_follow_scores(points, scores, rules),
            "bonus_valid": check_bonus_points(points, rules),
        }
    )


def write_rule_evidence(
    stats: DataFrame,
    scores: DataFrame,
    points: DataFrame,
    warehouse: Warehouse,
    rules: ScoringRules = ScoringRules(),
) -> DataFrame:
    """Overwrite `match_rule_evidence` with the home flag, scores and points of the sides in each rule violation.

    The inputs are the three intermediate models, or manually edited copies of them. Match-level rules report all of a
    match's rows, while row-level rules report only the violating rows. `sides` counts the rows reported per violation.
    """
    home_violations = union_violations({"one_home": check_one_home_team(stats)})
    violations = materialize(
        audit_points(points, scores, rules).unionByName(home_violations)
    )
    join_keys = ["match_id", "team_id"]
    rule = F.col("rule")
    stats, scores, points = (
        keep_matching(df.select(*join_keys, *columns), violations, ["match_id"])
        for df, columns in (
            (stats, ["is_home"]),
            (scores, SCORE_COLUMNS),
            (points, POINTS_COLUMNS),
        )
    )
    stats_rows = lookup(
        violations.where(rule == "one_home").join(stats, "match_id"), points, join_keys
    )
    points_rows = lookup(
        violations.where(rule != "one_home").join(points, "match_id"), stats, join_keys
    )
    is_violation = F.when(rule == "follows_scores", _violates_score_rule(rules)).when(
        rule == "bonus_valid", _violates_bonus_rule(rules)
    )
    report = materialize(
        lookup(stats_rows.unionByName(points_rows), scores, join_keys).where(
            is_violation.otherwise(True)
        )
    )
    with_counts = lookup(
        report,
        report.groupBy("rule", "match_id").agg(F.count("*").alias("sides")),
        ["rule", "match_id"],
    )
    evidence = with_counts.select(
        *violations.columns,
        "sides",
        "team_id",
        "is_home",
        *SCORE_COLUMNS,
        *POINTS_COLUMNS
    )
    return warehouse.replace("match_rule_evidence", evidence)


MATCH_RULES: dict[str, Callable[[Models], DataFrame]] = {
    "two_teams": lambda models: check_two_teams(models.fact_team_match),
    "one_home": lambda models: check_one_home_team(models.team_match_stats),
    "pair_sum": lambda models: check_points_pair_sum(
        models.team_match_points, models.settings.scoring
    ),
    "follows_scores": lambda models: check_points_follow_scores(
        models.team_match_points, models.team_match_scores, models.settings.scoring
    ),
    "bonus_valid": lambda models: check_bonus_points(
        models.team_match_points, models.settings.scoring
    ),
}

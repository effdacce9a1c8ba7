"""Try bonus audits for two risks: double-counted penalty tries, and missing stats treated as zero tries."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import ScoringRules
from ruckmart.functions import scoring
from ruckmart.operators.rows import filter_not_null
from ruckmart.plans.players import side_totals
from ruckmart.plans.results import has_valid_opponent


def penalty_try_audit(scored_df: DataFrame, rules: ScoringRules) -> DataFrame:
    """For each side with a penalty try, infer from the score whether `tries` already includes it.

    If it does, only the automatic conversion is missing from the derived score. If not, the whole penalty try is.
    """
    tries = F.col("tries")
    penalty_tries = F.col("penalty_tries")
    derived_score = scoring.derive_score(
        replace(rules, penalty_tries_in_derived_score=False)
    )
    sides_df = scored_df.where(has_valid_opponent() & (penalty_tries > 0)).withColumn(
        "gap", F.col("team_score") - derived_score
    )
    is_included = F.col("gap") == penalty_tries * (
        rules.penalty_try_value - rules.try_value
    )
    is_separate = F.col("gap") == penalty_tries * rules.penalty_try_value
    affects_bonus = (tries < rules.try_bonus_threshold) & (
        tries + penalty_tries >= rules.try_bonus_threshold
    )
    return filter_not_null(sides_df, "gap").select(
        "match_id",
        "team_id",
        tries,
        penalty_tries,
        "gap",
        F.when(is_included, "included")
        .when(is_separate, "separate")
        .otherwise("unclear")
        .alias("verdict"),
        (is_included & affects_bonus).alias("bonus_double_counted"),
    )


def try_bonus_variants(
    completed_df: DataFrame, player_stats_df: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Return club season points as built, excluding penalty tries, and with missing tries filled from player stats."""
    player_tries_df = side_totals(player_stats_df, ["tries"]).withColumnRenamed(
        "team_id", "source_team_id"
    )
    other_points = F.col("total_points") - F.col("try_bonus_point")
    penalty_tries = F.col("penalty_tries")
    tries_only_bonus = scoring.try_bonus(
        F.col("tries"), penalty_tries, replace(rules, penalty_tries_in_try_bonus=False)
    )
    imputed_bonus = scoring.try_bonus(
        F.coalesce("tries", "players_tries"), penalty_tries, rules
    )
    return (
        completed_df.join(player_tries_df, ["match_id", "source_team_id"], "left")
        .groupBy("season", "team_id")
        .agg(
            F.count("*").alias("matches"),
            F.sum("total_points").alias("points_as_built"),
            F.sum(other_points + tries_only_bonus).alias(
                "points_without_penalty_tries"
            ),
            F.sum(other_points + imputed_bonus).alias("points_with_player_tries"),
            F.count_if(
                F.col("tries").isNull() & F.col("players_tries").isNotNull()
            ).alias("filled_matches"),
        )
    )

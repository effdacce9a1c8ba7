"""Team statistics: home/away splits, defensive performance and win drivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.operators.joins import lookup
from ruckmart.operators.rows import filter_not_null, literal_table, melt
from ruckmart.plans.results import (
    completed_sides,
    has_valid_opponent,
    with_opponent_columns,
)
from ruckmart.runtime import materialize
from ruckmart.schemas import TEAM_MEASURES

# Opponent attacking measures used to assess a team's defence.
CONCEDED_MEASURES = (
    "tries",
    "line_breaks",
    "metres_carried",
    "offloads",
    "ruck_speed_0_3_pct",
)


def home_away_splits(sides: DataFrame) -> DataFrame:
    """Compute each club's home and away means for every measure, and the away-to-home ratio.

    A match at which neither club was at home counts as away. Percentage measures use unweighted means.
    """
    unpivoted = melt(
        filter_not_null(sides, "team_id"), ["team_id", "at_home"], TEAM_MEASURES
    )
    home_value = F.when(F.col("at_home"), F.col("value"))
    away_value = F.when(~F.col("at_home"), F.col("value"))
    return (
        unpivoted.groupBy("team_id", "measure")
        .agg(
            F.count(home_value).alias("home_matches"),
            F.count(away_value).alias("away_matches"),
            F.avg(home_value).alias("home_mean"),
            F.avg(away_value).alias("away_mean"),
        )
        .withColumn("away_ratio", F.try_divide("away_mean", "home_mean"))
    )


def opposition_profile(sides: DataFrame) -> DataFrame:
    """Compare opponents' performance against each club with their baseline against all other clubs.

    The baseline uses an opponent's overall total minus its total against this club, avoiding a match-level self-join.
    """
    attacks = sides.where(has_valid_opponent()).withColumnsRenamed(
        {"team_id": "attacker", "opponent_id": "defender"}
    )
    matchup_totals = materialize(
        melt(attacks, ["attacker", "defender"], CONCEDED_MEASURES)
        .groupBy("attacker", "defender", "measure")
        .agg(F.count("*").alias("met"), F.sum("value").alias("allowed"))
    )
    attacker_totals = matchup_totals.groupBy("attacker", "measure").agg(
        F.sum("met").alias("played"), F.sum("allowed").alias("total")
    )
    baseline_mean = F.try_divide(
        F.col("total") - F.col("allowed"), F.col("played") - F.col("met")
    )
    return (
        lookup(matchup_totals, attacker_totals, ["attacker", "measure"], "inner")
        .where(F.col("played") > F.col("met"))
        .groupBy(F.col("defender").alias("team_id"), "measure")
        .agg(
            F.sum("met").alias("matches"),
            (F.sum("allowed") / F.sum("met")).alias("allowed_mean"),
            (F.sum(baseline_mean * F.col("met")) / F.sum("met")).alias("usual_mean"),
        )
    )


def win_drivers(scored_sides: DataFrame) -> DataFrame:
    """For each measure, count wins by the side that led in it and correlate the lead with the score margin.

    Each match is counted once, from the home side's perspective. It is `decided` if both the lead and the margin are
    non-zero. `correlation` is null if either is constant.
    """
    # Pack the measures into one array column to keep the generated code small.
    packed = scored_sides.withColumn("figures", F.array(*TEAM_MEASURES))
    home_sides = completed_sides(with_opponent_columns(packed, ["figures"])).where(
        "is_home"
    )
    leads = home_sides.selectExpr(
        "team_score - opponent_score AS margin",
        "posexplode(zip_with(figures, opponent_figures, (own, opposing) -> own - opposing)) AS (measure_no, lead)",
    )
    lead, margin = F.col("lead"), F.col("margin")
    sign_agreement = F.signum(lead) * F.signum(margin)
    has_variance = (F.min(lead) < F.max(lead)) & (F.min(margin) < F.max(margin))
    correlation = F.try_divide(
        F.covar_pop(lead, margin), F.stddev_pop(lead) * F.stddev_pop(margin)
    )
    measure_stats = (
        filter_not_null(leads, "lead")
        .groupBy("measure_no")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(sign_agreement != 0).alias("decided"),
            F.count_if(sign_agreement > 0).alias("leader_won"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )
    measure_rows = [
        {"measure_no": index, "measure": name}
        for index, name in enumerate(TEAM_MEASURES)
    ]
    measures = literal_table(scored_sides.sparkSession, measure_rows).join(
        measure_stats, "measure_no", "left"
    )
    return measures.drop("measure_no").fillna(0, ["matches", "decided", "leader_won"])

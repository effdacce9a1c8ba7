"""Models that are trained on rows before a cutoff date and applied to the remaining rows."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ruckmart.functions.dates import date_key, timestamp_literal
from ruckmart.learning.discriminant import fit_discriminant
from ruckmart.learning.features import standard_scores
from ruckmart.operators.joins import lookup
from ruckmart.operators.rows import distinct_rows
from ruckmart.plans.dimensions import positions_by_name
from ruckmart.plans.results import finite_margin
from ruckmart.plans.staging import SIDE_KEY, filter_known_players
from ruckmart.runtime import materialize
from ruckmart.schemas import PLAYER_MEASURES

# Smoothing prior: each club's record starts with this many drawn matches.
PRIOR_MATCHES = 4
_RECORD_FEATURES = ("margin", "balance")

# Measures of a team's open play, excluding scoring.
GENERAL_PLAY_MEASURES = (
    "entries_22m",
    "line_breaks",
    "clean_breaks",
    "carries",
    "metres_carried",
    "passes",
    "kicks",
    "offloads",
    "possession",
    "rucks_won",
)


def _records_before_each_day(results: DataFrame) -> DataFrame:
    """Compute each club's smoothed mean margin and net win rate before each of its match days.

    The window has one row per club and day, so partition size is bounded by the number of days. The frame excludes
    the current day to avoid target leakage.
    """
    margin = finite_margin()
    daily_totals = results.groupBy("team_id", "match_day").agg(
        F.count("*").alias("matches"),
        F.sum(margin).alias("margin"),
        F.sum(F.signum(margin)).alias("balance"),
    )
    prior_days = (
        Window.partitionBy("team_id")
        .orderBy("match_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_sum(name: str) -> Column:
        return F.coalesce(F.sum(name).over(prior_days), F.lit(0))

    record = F.struct(
        *(
            (running_sum(name) / (running_sum("matches") + PRIOR_MATCHES)).alias(name)
            for name in _RECORD_FEATURES
        )
    )
    return daily_totals.select("team_id", "match_day", record.alias("record"))


def predict_home_wins(results: DataFrame, cutoff: date) -> DataFrame:
    """Predict home win probability for non-drawn matches from `cutoff` on, by logistic regression on earlier ones."""
    results = materialize(
        results.select(
            "match_id",
            "team_id",
            "opponent_id",
            "match_day",
            "is_home",
            "team_score",
            "opponent_score",
        )
    )
    records = _records_before_each_day(results)
    examples = results.where("is_home AND team_score != opponent_score").selectExpr(
        "match_id",
        "team_id AS home_id",
        "opponent_id AS away_id",
        "match_day",
        "team_score > opponent_score AS home_won",
    )
    output_cols = examples.columns
    for side in ("home", "away"):
        join_keys = {f"{side}_id": "team_id", "match_day": "match_day"}
        examples = lookup(
            examples, records.withColumnRenamed("record", side), join_keys, "inner"
        )
    examples = materialize(examples)
    train_df = examples.where(F.col("match_day") < cutoff)
    holdout_df = examples.where(F.col("match_day") >= cutoff)
    if train_df.isEmpty():
        return holdout_df.select(*output_cols, F.lit(0.5).alias("probability"))

    diffs = [F.col("home")[name] - F.col("away")[name] for name in _RECORD_FEATURES]
    model = LogisticRegression(regParam=0.01, family="binomial", tol=1e-4).fit(
        train_df.withColumns(
            {
                "features": array_to_vector(F.array(*diffs)),
                "label": F.col("home_won").cast("int"),
            }
        )
    )
    log_odds = sum(
        (diff * float(weight) for diff, weight in zip(diffs, model.coefficients)),
        F.lit(model.intercept),
    )
    return holdout_df.select(
        *output_cols, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def expected_tries(current_stats: DataFrame, cutoff: date) -> DataFrame:
    """Predict tries from general play measures by linear regression, for every row outside the training set."""
    is_training = F.col("tries").isNotNull() & (
        F.col("landed_at") < timestamp_literal(cutoff)
    )
    df = materialize(
        current_stats.select(
            *SIDE_KEY, "tries", *GENERAL_PLAY_MEASURES, is_training.alias("is_training")
        )
    )
    train_df = df.where("is_training")
    holdout_df = df.where("NOT is_training")
    if train_df.isEmpty():
        return holdout_df.select(*SIDE_KEY, "tries", F.lit(0.0).alias("expected"))
    features = standard_scores(train_df, GENERAL_PLAY_MEASURES)
    regression = LinearRegression(labelCol="tries", regParam=0.01, solver="normal")
    model = regression.fit(train_df.withColumn("features", features))
    predictions = model.transform(holdout_df.withColumn("features", features))
    return predictions.select(
        *SIDE_KEY, "tries", F.greatest("prediction", F.lit(0.0)).alias("expected")
    )


def infer_position_group(
    player_stats: DataFrame, positions: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the position group from physique and match statistics, for every row outside the training set."""
    groups = (
        positions_by_name(positions)
        .where("position_group != 'Unknown'")
        .drop("position_id")
    )
    df = lookup(filter_known_players(player_stats), groups, ["position"])
    is_training = F.col("position_group").isNotNull() & (
        F.col("game_date") < date_key(F.lit(cutoff))
    )
    train_df = distinct_rows(df.where(is_training), "position_group", *PLAYER_MEASURES)
    output_cols = ("player_id", "match_id", "position_group")
    holdout_df = distinct_rows(
        df.where(~is_training.eqNullSafe(True)), *output_cols, *PLAYER_MEASURES
    )

    # Safe to collect: the number of groups is bounded by the fixed list of positions.
    classes = sorted(
        row.position_group
        for row in groups.select("position_group").distinct().collect()
    )
    model = fit_discriminant(train_df, PLAYER_MEASURES, "position_group", classes)
    if model is None:
        return holdout_df.select(
            *output_cols, F.lit("Unknown").alias("predicted_group")
        )
    return model.classify(holdout_df, output_cols, "predicted_group")

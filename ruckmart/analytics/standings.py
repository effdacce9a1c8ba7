"""League tables and other aggregates of club results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.config import ALL_VALUES
from ruckmart.functions.dates import season_of
from ruckmart.operators.intervals import expand_intervals
from ruckmart.operators.joins import keep_matching, lookup
from ruckmart.operators.ranking import add_rank_counts
from ruckmart.runtime import materialize

LEAGUE_TABLE_KEY = ("competition_id", "season")


def count_results(result_code: str) -> Column:
    """Count the rows whose `result` equals `result_code` (`W`, `D` or `L`)."""
    return F.count_if(F.col("result") == result_code)


def regular_rounds(rounds: DataFrame) -> DataFrame:
    """Return regular-season league rounds. Points from play-offs and cup ties do not count towards the standings."""
    return rounds.where(
        "competition = 'League' AND round_type = 'normal' AND start_date <= end_date"
    )


def _filter_regular_season(results: DataFrame, rounds: DataFrame) -> DataFrame:
    round_dates = expand_intervals(
        regular_rounds(rounds), F.col("start_date"), F.col("end_date"), "match_day"
    )
    return keep_matching(results, round_dates, ["match_day"])


def _with_standing(
    club_totals: DataFrame, group_cols: tuple[str, ...], rank_cols: list[Column]
) -> DataFrame:
    ranked = add_rank_counts(
        materialize(club_totals), group_cols, [-col for col in rank_cols]
    )
    return ranked.withColumn("standing", F.col("ahead") + 1).drop("ahead", "group_size")


def league_table(results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Build each competition's regular-season table, ranked by league points, then wins, then score difference.

    Only matches dated within a regular-season round count. Clubs tied on all three criteria share a `standing`.
    """
    club_totals = (
        _filter_regular_season(results, rounds)
        .groupBy(*LEAGUE_TABLE_KEY, "team_id")
        .agg(
            F.count("*").alias("played"),
            count_results("W").alias("won"),
            count_results("D").alias("drawn"),
            count_results("L").alias("lost"),
            F.sum("team_score").alias("scored"),
            F.sum("opponent_score").alias("conceded"),
            F.sum("bonus_points").alias("bonus_points"),
            F.sum("total_points").alias("league_points"),
        )
    )
    rank_cols = [
        F.col("league_points"),
        F.col("won"),
        F.col("scored") - F.col("conceded"),
    ]
    return _with_standing(club_totals, LEAGUE_TABLE_KEY, rank_cols)


def standings_by_round(results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Compute each club's cumulative matches, league points and standing after each regular-season round.

    `standing` is based on league points only. A club gets a row even for rounds in which it did not play.
    """
    round_ends = regular_rounds(rounds).select(
        season_of(F.col("start_date")).alias("season"), "round_id", "end_date"
    )
    key_cols = (*LEAGUE_TABLE_KEY, "team_id")
    daily = _filter_regular_season(results, rounds).groupBy(*key_cols, "match_day")
    daily = daily.agg(
        F.count("*").alias("played"), F.sum("total_points").alias("league_points")
    )
    # Collapse to one row per club and season before joining to rounds. Each array holds at most a year of daily totals.
    seasons = daily.groupBy(*key_cols).agg(
        F.collect_list(F.struct("match_day", "played", "league_points")).alias("days")
    )
    days_to_date = F.filter("days", lambda day: day["match_day"] <= F.col("end_date"))

    def sum_to_date(field: str) -> Column:
        return F.aggregate(
            days_to_date[field], F.lit(0).cast("long"), lambda acc, value: acc + value
        ).alias(field)

    running_totals = lookup(seasons, round_ends, ["season"], "inner")
    running_totals = running_totals.select(
        *key_cols, "round_id", sum_to_date("played"), sum_to_date("league_points")
    )
    return _with_standing(
        running_totals, (*LEAGUE_TABLE_KEY, "round_id"), [F.col("league_points")]
    )


def season_points(results: DataFrame) -> DataFrame:
    """Compute each club's season totals across all competitions and rounds."""
    return results.groupBy("season", "team_id").agg(
        F.count("*").alias("played"),
        count_results("W").alias("won"),
        F.sum("bonus_points").alias("bonus_points"),
        F.sum("total_points").alias("league_points"),
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Compute the record for each pair of clubs that have played each other. `club_a` is the slug that sorts first."""
    winner = F.when(F.col("result") == "W", F.col("team_id")).when(
        F.col("result") == "L", F.col("opponent_id")
    )
    return (
        results.where(F.col("team_id") < F.col("opponent_id"))
        .groupBy(F.col("team_id").alias("club_a"), F.col("opponent_id").alias("club_b"))
        .agg(
            F.count("*").alias("meetings"),
            count_results("W").alias("a_wins"),
            count_results("D").alias("draws"),
            count_results("L").alias("b_wins"),
            F.sum("team_score").alias("a_scored"),
            F.sum("opponent_score").alias("b_scored"),
            F.max("match_day").alias("last_day"),
            F.max_by(winner, F.struct("match_day", "match_id")).alias("last_winner"),
        )
    )


def dashboard_totals(results: DataFrame) -> DataFrame:
    """Cube results by season, competition, club and side, with `*` marking rolled-up dimensions.

    Match counts subtract double-counted rows to avoid a distinct count, which would expand every match into all
    sixteen grouping sets. Both rows of a match fall in the same group only when `team_id` is rolled up, and either
    `side` is also rolled up or neither club was at home.
    """
    dimensions = ("season", "competition_id", "team_id", "side")
    is_second_row = F.col("team_id") > F.col("opponent_id")
    base_totals = (
        results.withColumns(
            {
                "season": F.col("season").cast("string"),
                "side": F.when(F.col("is_home"), "home").otherwise("away"),
            }
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_second_row).alias("second_rows"),
            F.count_if(
                is_second_row & ~F.col("is_home") & ~F.col("opponent_at_home")
            ).alias("second_away_rows"),
            count_results("W").alias("won"),
            F.sum("total_points").alias("points"),
            F.sum("team_score").alias("scored"),
        )
    )
    double_counted = (
        F.when(F.grouping("team_id") == 0, 0)
        .when(F.grouping("side") == 0, F.sum("second_away_rows"))
        .otherwise(F.sum("second_rows"))
    )
    totals = base_totals.cube(*dimensions).agg(
        F.sum("rows").alias("sides"),
        (F.sum("rows") - double_counted).alias("matches"),
        F.sum("won").alias("wins"),
        F.sum("points").alias("league_points"),
        (F.sum("scored") / F.sum("rows")).alias("mean_score"),
    )
    return totals.fillna(ALL_VALUES, list(dimensions))

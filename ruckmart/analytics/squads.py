"""Squad selection analytics: squad changes, teammate co-occurrence and forward pack weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.functions.squads import identified_players
from ruckmart.operators.cooccurrence import frequent_pairs
from ruckmart.operators.joins import keep_matching, lookup
from ruckmart.operators.rows import distinct_rows, filter_not_null
from ruckmart.operators.sequences import with_range_chunks, with_previous
from ruckmart.plans.staging import SIDE_KEY

STARTING_FORWARDS = ("Front Row", "Second Row", "Back Row")


def _extract_squads(current_stats: DataFrame) -> DataFrame:
    return current_stats.withColumn(
        "squad", identified_players(F.col("players"))
    ).where(F.size("squad") > 0)


def squad_changes(current_stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the players each team retained, added and dropped since its previous non-empty squad."""
    squads = lookup(
        _extract_squads(current_stats),
        matches.select("match_id", "date"),
        ["match_id"],
        "inner",
    )
    key_cols = ["team_id"]
    order_cols = ["date", "match_id"]
    squads = with_range_chunks(
        squads.select(*key_cols, *order_cols, "squad"), key_cols, order_cols
    )
    history = with_previous(
        squads,
        key_cols,
        order_cols,
        F.col("stretch"),
        carried=["match_id", "squad"],
        depth=1,
    )
    previous_match = F.get("previous", 0)
    retained_count = F.array_size(
        F.array_intersect("squad", previous_match["squad"])
    ).cast("long")
    return history.select(
        "team_id",
        "match_id",
        previous_match["match_id"].alias("previous_match_id"),
        F.array_size("squad").cast("long").alias("squad_size"),
        retained_count.alias("retained"),
        (F.array_size("squad") - retained_count).alias("came_in"),
        (F.array_size(previous_match["squad"]) - retained_count).alias("went_out"),
    )


def teammate_partnerships(
    current_stats: DataFrame, min_shared_squads: int = 5
) -> DataFrame:
    """Return player pairs frequently selected together, with their team's mean tries in those matches.

    `overlap` is the Jaccard similarity: squads containing both players divided by squads containing either.
    """
    squads = _extract_squads(current_stats).select(
        F.struct("team_id", "match_id").alias("group"),
        F.col("squad").alias("members"),
        F.col("tries").alias("value"),
    )
    return frequent_pairs(squads, min_shared_squads).select(
        F.col("a").alias("player_a"),
        F.col("b").alias("player_b"),
        "together",
        (
            F.col("together")
            / (F.col("groups_a") + F.col("groups_b") - F.col("together"))
        ).alias("overlap"),
        F.col("mean_value").alias("mean_tries"),
    )


def pack_profile(
    player_stats: DataFrame, current_stats: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the mean weight of each side's starting forwards with its scrum and lineout success rates."""
    forward_positions = positions.where(
        F.col("position_group").isin(*STARTING_FORWARDS)
    )
    forwards = keep_matching(
        filter_not_null(player_stats, "team_id"), forward_positions, ["position"]
    )
    packs = (
        distinct_rows(forwards, *SIDE_KEY, "weight_kg")
        .groupBy(*SIDE_KEY)
        .agg(
            F.count("*").alias("forwards"),
            F.count("weight_kg").alias("weighed"),
            F.avg("weight_kg").alias("mean_weight_kg"),
        )
    )
    set_pieces = current_stats.select(
        *SIDE_KEY,
        F.try_divide("scrums_won", "total_scrums").alias("scrum_success"),
        F.try_divide("lineouts_won", "total_lineouts").alias("lineout_success"),
    )
    return packs.join(set_pieces, list(SIDE_KEY), "left")

"""Live tables over the player feed: career totals, the player dimension and feed health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import UNKNOWN_COMPETITION, PlayerCleaning
from ruckmart.functions.dates import date_from_key
from ruckmart.functions.numbers import sum_or_zero
from ruckmart.operators.joins import keep_matching
from ruckmart.operators.rows import distinct_rows
from ruckmart.plans import players
from ruckmart.plans.staging import stg_player_stats
from ruckmart.sources.tables import Tables
from ruckmart.sources.warehouse import Warehouse
from ruckmart.streaming.sink import LiveTable, build_upsert_table

CAREER_MEASURES = ("tries", "points", "carries", "tackles_made")

# A row is late if it lands more than this many days after its match.
LATE_AFTER_DAYS = 3


def player_totals(
    player_stats: DataFrame,
    warehouse: Warehouse,
    cleaning_rules: PlayerCleaning = PlayerCleaning(),
) -> LiveTable:
    """Build the `player_totals` live table: running career totals over deduplicated rows."""
    changes = (
        distinct_rows(
            stg_player_stats(player_stats, cleaning_rules),
            "player_id",
            "game_date",
            *CAREER_MEASURES,
        )
        .groupBy("player_id")
        .agg(
            F.count("*").alias("appearances"),
            *(sum_or_zero(measure).alias(measure) for measure in CAREER_MEASURES),
            F.max("game_date").alias("last_game_date"),
        )
    )
    return build_upsert_table(warehouse, "player_totals", changes, ["player_id"])


def dim_player(
    player_stats: DataFrame,
    static_tables: Tables,
    warehouse: Warehouse,
    cleaning_rules: PlayerCleaning = PlayerCleaning(),
) -> LiveTable:
    """Build the `dim_player` live table.

    Spark keeps the attribute vote counts as streaming state, and each micro-batch recomputes the affected players.
    """
    bucket_expr = warehouse.by_key("player_id")

    def process_batch(changed_votes: DataFrame) -> None:
        upserted = warehouse.upsert(
            "dim_player_votes", changed_votes, players.VOTE_KEY, partition=bucket_expr
        )
        vote_counts = keep_matching(
            warehouse.read_near("dim_player_votes", upserted), upserted, ["player_id"]
        )
        updated_players = players.dim_player(
            vote_counts, static_tables["ref_position"], static_tables["ref_team"]
        )
        warehouse.upsert(
            "dim_player", updated_players, ["player_id"], partition=bucket_expr
        )

    return LiveTable(
        warehouse,
        "dim_player",
        players.count_votes(stg_player_stats(player_stats, cleaning_rules)),
        process_batch,
    )


def arrival_windows(player_stats: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Build the `arrival_windows` live table.

    It tracks volume and lateness per competition over 7-day sliding windows that start at each midnight.
    """
    delay_days = F.datediff(
        F.col("landed_at").cast("date"), date_from_key(F.col("game_date"))
    ).cast("long")
    competition = F.coalesce("competition_id", F.lit(UNKNOWN_COMPETITION))
    counts = (
        player_stats.select(
            "landed_at", competition.alias("competition_id"), delay_days.alias("delay")
        )
        .groupBy(
            F.window("landed_at", "7 days", "1 day").alias("window_start"),
            "competition_id",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("delay").isNull()).alias("undated"),
            F.count_if(F.col("delay") > LATE_AFTER_DAYS).alias("late"),
            F.max("delay").alias("max_delay"),
        )
    )
    changes = counts.withColumn(
        "window_start", F.col("window_start.start").cast("date")
    )
    return build_upsert_table(
        warehouse, "arrival_windows", changes, ["window_start", "competition_id"]
    )

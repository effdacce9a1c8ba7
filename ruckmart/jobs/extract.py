"""Extract one season's raw tables, or backfill the matches of all seasons, from landed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruckmart.config import SeasonScope
from ruckmart.functions.numbers import sum_or_zero
from ruckmart.operators.joins import anti_join
from ruckmart.operators.rows import union_by_name
from ruckmart.plans import scope as scoping
from ruckmart.plans.competitions import matches_by_season
from ruckmart.plans.models import Models
from ruckmart.runtime import materialize
from ruckmart.sources.tables import Tables
from ruckmart.sources.warehouse import Warehouse

MATCHES_BY_SEASON = "matches_by_season"


def extract_season(
    tables: Tables, warehouse: Warehouse, scope: SeasonScope
) -> DataFrame:
    """Overwrite the raw tables `match_details`, `team_stats` and `player_stats`, and return a load summary.

    An empty result is treated as an upstream failure and leaves the existing table unchanged.
    """
    registry = tables["match_registry"]
    details = tables["match_details"]
    team_stats = tables["team_stats"]
    player_stats = tables["player_stats"]
    matches = materialize(
        scoping.season_matches(registry, details, tables["ref_team"], scope)
    )
    roster = materialize(scoping.distinct_roster(team_stats, matches))
    raw_tables = {
        "match_details": matches,
        "team_stats": scoping.season_team_stats(team_stats, matches),
        "player_stats": scoping.season_player_stats(player_stats, roster, matches),
    }
    missing_ids = {
        "match_details": anti_join(
            scoping.dates_in_window(registry, scope), details, ["match_id"]
        ),
        "team_stats": anti_join(
            scoping.distinct_participants(matches), team_stats, ["team_id"]
        ),
        "player_stats": anti_join(roster, player_stats, ["player_id"]),
    }
    return _load_summary(
        warehouse.replace_all(raw_tables, keep_if_empty=True, scope=str(scope)),
        missing_ids,
    )


def _load_summary(
    raw_tables: dict[str, DataFrame], missing_ids: dict[str, DataFrame]
) -> DataFrame:
    """Summarize each raw table: row, match and player counts, date range, and expected ids missing from the source."""

    def with_table_name(name: str, df: DataFrame) -> DataFrame:
        return df.withColumn("table_name", F.lit(name))

    matches = raw_tables["match_details"].select(
        "match_id", F.col("date").cast("date").alias("day"), "rescued"
    )
    match_ids = union_by_name(
        with_table_name(name, df.select("match_id")) for name, df in raw_tables.items()
    )
    metrics = [
        match_ids.groupBy("table_name", "match_id")
        .count()
        .join(matches, "match_id", "left"),
        with_table_name(
            "player_stats",
            raw_tables["player_stats"].agg(
                F.count_distinct("player_id").alias("players")
            ),
        ),
        *(
            with_table_name(name, ids.agg(F.count("*").alias("missing")))
            for name, ids in missing_ids.items()
        ),
    ]
    return (
        union_by_name(metrics)
        .groupBy("table_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            F.count("match_id").alias("matches"),
            F.count_if("rescued").alias("rescued"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            sum_or_zero("players").alias("players"),
            sum_or_zero("missing").alias("missing"),
        )
    )


def backfill_seasons(
    tables: Tables, warehouse: Warehouse, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Write the matches of every competition, partitioned by season. If `seasons` is given, reload only those.

    Use `warehouse.read_part(MATCHES_BY_SEASON, season)` to read a single partition.
    """
    matches = matches_by_season(Models(tables).dated_matches)
    return warehouse.replace_parts(MATCHES_BY_SEASON, matches, "season", only=seasons)

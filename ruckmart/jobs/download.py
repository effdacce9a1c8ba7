"""Download only the files needed for one season, directly from the source.

Each step provides the ids for the next: match ids come from the registry, team ids from the matches, and player ids
from the team squads. Missing or corrupt match, team and player files don't abort the download.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ruckmart.config import SeasonScope
from ruckmart.functions.squads import squad_to_json
from ruckmart.operators.joins import lookup
from ruckmart.operators.ranking import first_per_group
from ruckmart.operators.rows import filter_not_null, literal_table, union_by_name
from ruckmart.plans import scope as scoping
from ruckmart.runtime import materialize, release_materialized
from ruckmart.schemas import MATCH_FILE, MATCH_REGISTRY, PLAYER_FILE, TEAM_FILE
from ruckmart.sources.fetch import fetch_files
from ruckmart.sources.landing import decode_files, file_rows, file_statuses
from ruckmart.sources.warehouse import Warehouse

# The source stores its registry alongside the match files, under this id.
REGISTRY_ID = "match_registry"

# Measures whose column names may start with a digit in the source team files.
SOURCE_COLUMN_NAMES = {"entries_22m": "22m_entries", "conversion_22m": "22m_conversion"}

_TEAM_DOWNLOAD_SCHEMA = StructType(
    [
        *TEAM_FILE,
        *(
            StructField(source, TEAM_FILE[target].dataType)
            for target, source in SOURCE_COLUMN_NAMES.items()
        ),
    ]
)


class _SeasonDownload(NamedTuple):
    """A season's matches, the match, team and player file rows with their `path`, and the status of each request."""

    matches: DataFrame
    details: DataFrame
    team_rows: DataFrame
    player_rows: DataFrame
    statuses: DataFrame


def _id_from_path() -> Column:
    return F.url_decode(F.regexp_extract("path", r"/(.*)\.parquet\z", 1))


def _fetch_files(
    ids: DataFrame, kind: str, schema: StructType, base_url: str
) -> tuple[DataFrame, DataFrame]:
    """Fetch and decode the files with the given ids, and return their rows and per-file statuses."""
    responses = fetch_files(ids, kind, base_url)
    records = materialize(decode_files(responses, schema))
    release_materialized(responses)
    return file_rows(records).withColumnRenamed(
        "fetched_at", "landed_at"
    ), file_statuses(records)


def _fetch_season(
    base_url: str, registry: DataFrame, teams: DataFrame, scope: SeasonScope
) -> _SeasonDownload:
    candidate_ids = scoping.dates_in_window(registry, scope).select("match_id")
    details, match_statuses = _fetch_files(candidate_ids, "match", MATCH_FILE, base_url)
    details = details.withColumn("match_id", _id_from_path())
    matches = materialize(scoping.season_matches(registry, details, teams, scope))

    team_rows, team_statuses = _fetch_files(
        scoping.distinct_participants(matches), "team", _TEAM_DOWNLOAD_SCHEMA, base_url
    )
    team_rows = team_rows.withColumns(
        {
            target: F.coalesce(target, source)
            for target, source in SOURCE_COLUMN_NAMES.items()
        }
    )
    player_rows, player_statuses = _fetch_files(
        team_rows.select(F.explode("players")), "player", PLAYER_FILE, base_url
    )
    statuses = union_by_name([match_statuses, team_statuses, player_statuses])
    return _SeasonDownload(
        matches,
        details,
        team_rows.drop(*SOURCE_COLUMN_NAMES.values()),
        player_rows,
        statuses,
    )


def _fetch_registry(spark: SparkSession, base_url: str) -> tuple[DataFrame, DataFrame]:
    df, status = _fetch_files(
        literal_table(spark, [{"id": REGISTRY_ID}]), "match", MATCH_REGISTRY, base_url
    )
    if (df := filter_not_null(df, "match_id")).isEmpty():
        raise FileNotFoundError(f"no readable match registry at {base_url}")
    return (
        first_per_group(df, ["match_id"], ["file_row"]).select(*MATCH_REGISTRY.names),
        status,
    )


def download_season(
    base_url: str, teams: DataFrame, scope: SeasonScope
) -> dict[str, DataFrame]:
    """Download the registry and the season's files, and return them as input tables for any job, plus `file_status`."""

    def to_landed_table(df: DataFrame, id_column: str) -> DataFrame:
        return filter_not_null(df, "match_id", id_column).drop("path", "file_row")

    registry, registry_status = _fetch_registry(teams.sparkSession, base_url)
    download = _fetch_season(base_url, registry, teams, scope)
    return {
        "match_registry": registry,
        "match_details": download.details.drop("path"),
        "team_stats": to_landed_table(download.team_rows, "team_id"),
        "player_stats": to_landed_table(download.player_rows, "player_id"),
        "file_status": registry_status.unionByName(download.statuses),
    }


def store_season(
    base_url: str,
    registry: DataFrame,
    teams: DataFrame,
    scope: SeasonScope,
    warehouse: Warehouse,
) -> DataFrame:
    """Download a season listed in `registry` into the three raw tables, then overwrite and return `download_status`.

    `download_status` has one row per request, with its `status`, its total `file_rows`, and the `kept_rows` and
    `kept_tries` left after filtering to the season's matches. A raw table is left unchanged if no rows remain for it.
    """
    download = _fetch_season(base_url, registry, teams, scope)
    team_rows = scoping.filter_to_matches(download.team_rows, download.matches)
    player_rows = scoping.filter_to_matches(download.player_rows, download.matches)
    raw_tables = {
        "match_details": download.matches,
        "team_stats": team_rows.select(*TEAM_FILE.names).withColumn(
            "players", squad_to_json(F.col("players"))
        ),
        "player_stats": player_rows.select(*PLAYER_FILE.names),
    }
    warehouse.replace_all(raw_tables, keep_if_empty=True, scope=str(scope))

    source_id = _id_from_path().alias("source_id")
    loaded = union_by_name(
        [
            download.matches.select(
                F.lit("match").alias("kind"), F.col("match_id").alias("source_id")
            ),
            team_rows.select(F.lit("team").alias("kind"), source_id, "tries"),
            player_rows.select(F.lit("player").alias("kind"), source_id, "tries"),
        ]
    )
    loaded = loaded.groupBy("kind", "source_id").agg(
        F.count("*").alias("kept_rows"), F.sum("tries").alias("kept_tries")
    )
    requests = download.statuses.select(
        "kind", source_id, "status", F.col("row_count").alias("file_rows")
    )
    download_status = lookup(requests, loaded, ["kind", "source_id"]).fillna(
        0, ["kept_rows", "kept_tries"]
    )
    return warehouse.replace("download_status", download_status)

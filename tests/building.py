"""Builders for small input tables. All names, IDs and values that the tests put in them are synthetic."""

import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ruckmart.schemas import INPUT_TABLES

Rows = Sequence[Mapping[str, object]]

MATCH_DATE = "2025-10-04"
LEAGUE_ID = "1eeade4d"
CLUBS = "ABCDEF"


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 20:00 on `MATCH_DATE`."""
    return datetime(2025, 10, 4, 20) + timedelta(hours=hours)


def match(
    match_id: str,
    home: str | None = "A",
    away: str | None = "B",
    scores: tuple = (20, 10),
    **overrides,
) -> dict:
    """Build a raw league match record. Club `A` has the name `A`, the source ID `id_A` and the slug `a`."""
    return {
        "match_id": match_id,
        "competition_id": LEAGUE_ID,
        "competition": "League",
        "home_team_id": home and f"id_{home}",
        "home_team": home,
        "home_score": scores[0],
        "away_team_id": away and f"id_{away}",
        "away_team": away,
        "away_score": scores[1],
        "file_row": 0,
        "landed_at": timestamp_at_hour(0),
    } | overrides


def side(match_id: str, club: str, **overrides) -> dict:
    """Build a raw stats record for one team in a match."""
    return {
        "match_id": match_id,
        "team_id": f"id_{club}",
        "landed_at": timestamp_at_hour(1),
    } | overrides


def make_appearance(
    player_id: str, match_id: str = "m1", club: str = "A", **overrides
) -> dict:
    """Build a player's record for one match."""
    return {
        "player_id": player_id,
        "name": f"Player {player_id}",
        "team": club,
        "team_id": f"id_{club}",
        "position": "hook",
        "match_id": match_id,
        "game_date": 20251004,
        "landed_at": timestamp_at_hour(2),
    } | overrides


def to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def make_landed_file(path: str, content: pa.Table | bytes | None, **overrides) -> dict:
    """Build a landed file record, using the first path segment as its kind."""
    body = to_parquet_bytes(content) if isinstance(content, pa.Table) else content
    kind = path.split("/")[0]
    return {
        "path": path,
        "kind": kind,
        "http_status": 200,
        "fetched_at": timestamp_at_hour(9),
        "content": body,
    } | overrides


def make_input_tables(**tables: Rows) -> dict[str, Rows]:
    """Build all input tables. By default, matches are registered on `MATCH_DATE` and reference tables list six clubs."""
    match_ids = dict.fromkeys(
        row["match_id"] for row in tables.get("match_details", ())
    )
    position_groups = {
        "hook": "Front Row",
        "lock": "Second Row",
        "wing": "Back Three",
        "centre": "Centres",
    }
    return {
        **dict.fromkeys(INPUT_TABLES, ()),
        "match_registry": [
            {"match_id": match_id, "date": MATCH_DATE} for match_id in match_ids
        ],
        "ref_team": [
            {
                "team_id": c.lower(),
                "team_name": f"{c} Town",
                "source_team_id": f"id_{c}",
            }
            for c in CLUBS
        ],
        "ref_team_name_mapping": [
            {"source_team_name": c, "team_id": c.lower()} for c in CLUBS
        ],
        "ref_venue_team_mapping": [
            {"venue_id": f"ground_{c}", "team_id": c.lower()} for c in CLUBS
        ],
        "ref_position": [
            {
                "position_id": position_id,
                "position": position,
                "position_description": position,
                "position_group": group,
                "position_unit": "Forwards" if "Row" in group else "Backs",
            }
            for position_id, (position, group) in enumerate(position_groups.items(), 1)
        ],
    } | tables


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def create_dataframes(
    spark: SparkSession, tables: Mapping[str, Rows]
) -> dict[str, DataFrame]:
    return {
        name: spark.createDataFrame(to_arrow_table(name, rows), INPUT_TABLES[name])
        for name, rows in tables.items()
    }


def write_source_files(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Append one Parquet part file to each given table in a source folder, and return the folder's path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)

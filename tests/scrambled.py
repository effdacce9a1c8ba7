"""Generate random input tables that satisfy only the few constraints the source guarantees.

Values are drawn from small pools with many nulls, so ties, duplicates, collisions and hot keys are frequent.
"""

import random
from datetime import date, timedelta

from pyspark.sql.types import StructType

from ruckmart.config import UNIDENTIFIED_PLAYER
from ruckmart.schemas import PLAYER_STATS, REAL, TEAM_STATS, WHOLE
from tests.building import (
    LEAGUE_ID,
    Rows,
    to_arrow_table,
    timestamp_at_hour,
    make_landed_file,
)

NAN = float("nan")

_DATES = (
    "2025-07-31",
    "2025-08-01",
    "2025-10-04",
    "20251004",
    "2025-10-04 15:00:00",
    "2025-10-18",
    "2026-07-01",
)
_EDGE_CASE_DATES = (
    "2026-07-01 00:00:01",
    "2027-01-02",
    "2026-02-30",
    " 2025-10-04",
    "2025-10-04\n",
    "2025-1-4",
    "",
    None,
)
_GAME_DATES = (
    20250731,
    20250801,
    20251004,
    20251031,
    20251101,
    20260801,
    20260230,
    2025104,
    0,
    None,
)
_SLUGS = ("ash", "birch", "cedar", "élan", "Fir", "gum")
_MAPPED_NAMES = ("Ash", "Ash RFC", "Birch", "Cedar", "Élan", "Fir", "Gum", "No Slug")
_TEAM_NAMES = ("Ash", *_MAPPED_NAMES, " ASH", "Elan", "Birc", "", None)
_TEAM_IDS = ("t1", "t1", "t2", "t3", "t4", "t5", "246eeb15")
_PLAYER_IDS = (
    UNIDENTIFIED_PLAYER,
    UNIDENTIFIED_PLAYER,
    "daa26ade",
    "afcb69ea",
    *(f"p{n}" for n in range(14)),
)
_PLAYER_NAMES = (
    "Zoé Ward",
    "Zoe\u0301 Ward",
    "ZOÉ WARD ",
    "Jorvel Tannick",
    "Team Total",
    "TBC",
    "",
    None,
)
_POSITIONS = ("hook", "hook", "lock", "wing", "not_given", "groupless", "Hook", None)
_COMPETITIONS = (LEAGUE_ID, LEAGUE_ID, "cup", "unknown", None)
_SCORES = (0, 5, 5, 7, 10, 10, 12, 14, 20, 22, 9.5, 10.4, None, NAN)


def _generate_metrics(choice, schema: StructType) -> dict:
    pools = {WHOLE: (0, 0, 1, 1, 2, 4, None), REAL: (0.0, 0.5, 2.0, 88.25, None, NAN)}
    return {
        field.name: choice(pools[field.dataType])
        for field in schema
        if field.dataType in pools
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_match_details(rng: random.Random, match_ids: list[str]) -> list[dict]:
    choice = rng.choice
    return [
        {
            "match_id": match_id,
            "date": choice(_DATES + _EDGE_CASE_DATES),
            "kickoff_time": choice(("15:00", None)),
            "competition_id": choice(_COMPETITIONS),
            "competition": choice(("League", "A League", None)),
            "venue_id": choice(
                (*(f"v{index}" for index in range(8)), f"w{rng.randrange(30)}", None)
            ),
            **{
                f"{side}_team_id": choice((*_TEAM_IDS, "t9", None))
                for side in ("home", "away")
            },
            **{
                f"{side}_team": choice(_TEAM_NAMES[: choice((7, 7, 99))])
                for side in ("home", "away")
            },
            **{f"{side}_score": choice(_SCORES) for side in ("home", "away")},
            "file_row": file_row,
            "landed_at": timestamp_at_hour(hours),
        }
        for match_id in match_ids
        for hours in rng.sample((0, 24, 6000, 6048), choice((1, 1, 2, 3)))
        for file_row in range(choice((1, 1, 1, 2)))
    ]


def _generate_team_stats(rng: random.Random, match_ids: list[str]) -> list[dict]:
    choice = rng.choice
    return [
        _generate_metrics(choice, TEAM_STATS)
        | {
            "match_id": match_id,
            "team_id": team_id,
            "players": choice(
                (
                    None,
                    [],
                    *[
                        rng.choices(
                            (*_PLAYER_IDS[: 4 + 2 * int(team_id[-1])], None), k=5
                        )
                    ]
                    * 4,
                )
            ),
            "penalty_goals": choice((0, None)),
            "drop_goals": choice((0, 0, 0, 1, None)),
            "red_cards": 0,
            "kicks": None,
            "landed_at": timestamp_at_hour(hours),
        }
        for match_id in match_ids
        for team_id in rng.sample(_TEAM_IDS[1:], choice((0, 2, 6, 6)))
        for hours in rng.sample((-1, 48, 49, 6001), choice((1, 1, 2)))
    ]


def _generate_player_stats(rng: random.Random, match_ids: list[str]) -> list[dict]:
    choice = rng.choice
    rows = [
        _generate_metrics(choice, PLAYER_STATS)
        | {
            "player_id": choice((choice(_PLAYER_IDS), f"q{rng.randrange(150)}")),
            "name": choice((choice(_PLAYER_NAMES), f"Name {rng.randrange(3)}")),
            "team": choice(_TEAM_NAMES),
            "team_id": choice((*_TEAM_IDS, None)),
            "position": choice(_POSITIONS),
            "match_id": choice((*match_ids[:40], "unregistered")),
            "game_date": choice(_GAME_DATES),
            "competition_id": choice(_COMPETITIONS),
            "landed_at": timestamp_at_hour(choice((0, 4, 76, 100, 6000))),
        }
        for _ in range(900)
    ]
    redelivered = [row | {"landed_at": timestamp_at_hour(7000)} for row in rows[:60]]
    # Swap two columns to create near-duplicates that differ only in which column is null.
    swapped = [
        row | {"offload": row["offloads"], "offloads": row["offload"]}
        for row in rows[60:160]
    ]
    return rows + redelivered + swapped


def _generate_reference_tables(
    rng: random.Random, match_ids: list[str]
) -> dict[str, Rows]:
    choice = rng.choice
    club_names = ("Ash Town", "Birch", " Cedar", "Gum Vale RFC", None)
    start_dates = (
        date(2025, 7, 30),
        date(2025, 10, 3),
        date(2025, 10, 4),
        date(2025, 10, 17),
        date(2026, 12, 30),
        None,
    )
    positions = ("not_given", "hook", "hook", "lock", "wing", "groupless", None)
    groups = (
        "Unknown",
        "Front Row",
        "Centres",
        "Second Row",
        "Wings",
        None,
        "Back Row",
    )
    return {
        "ref_team": [
            {
                "team_id": slug,
                "team_name": choice(club_names),
                "source_team_id": choice((*_TEAM_IDS, None)),
            }
            for slug in (*_SLUGS[:-1], "hazel", "ivy")
        ],
        "ref_stadium": [
            {
                "stadium_id": f"s{index}",
                "club_name": choice(club_names),
                "venue_type": choice(
                    ("Primary Home", "Primary Home", "Marquee Venue", "Training", None)
                ),
                "latitude": choice((51.5, 53.25, -33.9, None, NAN)),
                "longitude": choice((-0.1, 151.2, 2.0)),
            }
            for index in range(10)
        ],
        "ref_team_name_mapping": [
            {"source_team_name": name, "team_id": slug}
            for name, slug in zip(_MAPPED_NAMES, ("ash", *_SLUGS, None))
        ],
        "ref_venue_team_mapping": [
            {"venue_id": f"v{index}", "team_id": choice((*_SLUGS, None))}
            for index in range(6)
        ],
        "ref_match_home_team_override": [
            {"match_id": match_id, "team_id": choice((*_SLUGS, None))}
            for match_id in (*match_ids[::9], "unplayed")
        ],
        "ref_rounds": [
            {
                "round_id": round_id,
                "season": choice(("25_26", None)),
                "competition": choice(("League", "League", "League", "Friendly", None)),
                "round_type": choice(("normal", "normal", "normal", "final")),
                "start_date": start_date,
                "end_date": choice(
                    (
                        None,
                        *[
                            (start_date or start_dates[1])
                            + timedelta(days=choice((-1, 0, 2, 3)))
                        ]
                        * 7,
                    )
                ),
            }
            for round_id, start_date in enumerate(start_dates * 3)
        ],
        "ref_position": [
            {
                "position_id": position_id,
                "position": position,
                "position_group": group,
                "position_unit": choice(("Backs", "")),
            }
            for position_id, (position, group) in enumerate(zip(positions, groups), -1)
        ],
    }


def _generate_landing_files(
    rng: random.Random, feed_tables: dict[str, list[dict]]
) -> list[dict]:
    files = [
        make_landed_file("team/gone", b"Not Found", http_status=404),
        make_landed_file("match/cut", b"PAR1"),
    ]
    for kind, table in (
        ("match", "match_details"),
        ("team", "team_stats"),
        ("player", "player_stats"),
    ):
        for index in range(12):
            content = to_arrow_table(
                table, rng.sample(feed_tables[table], index % 4)
            ).drop_columns("landed_at")
            files.append(
                make_landed_file(
                    f"{kind}/{index}",
                    content,
                    fetched_at=timestamp_at_hour(rng.choice((24, 9000))),
                )
            )
    return files


def generate_random_tables(seed: int) -> dict[str, Rows]:
    rng = random.Random(seed)
    match_ids = [f"{number:x}" for number in rng.sample(range(4096), 400)]
    feed_tables = {
        "match_details": _add_duplicates(
            rng, _generate_match_details(rng, match_ids[:-10])
        ),
        "team_stats": _add_duplicates(rng, _generate_team_stats(rng, match_ids)),
        "player_stats": _add_duplicates(rng, _generate_player_stats(rng, match_ids)),
    }
    registry = [
        {"match_id": match_id, "date": rng.choice(_DATES * 8 + _EDGE_CASE_DATES)}
        for match_id in match_ids[5:]
    ]
    files = _generate_landing_files(rng, feed_tables)
    return {
        "match_registry": registry,
        **feed_tables,
        "landing_files": files,
        **_generate_reference_tables(rng, match_ids),
    }

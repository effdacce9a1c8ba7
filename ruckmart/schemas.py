"""Explicit schemas for all input tables. The library never uses schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
DAY = DateType()
INSTANT = TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _schema(**types: DataType) -> StructType:
    return StructType(_fields(**types))


def subset(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


MATCH_REGISTRY = _schema(match_id=TEXT, home_team=TEXT, away_team=TEXT, date=TEXT)

MATCH_DETAILS = _schema(
    match_id=TEXT,
    date=TEXT,
    season=WHOLE,
    kickoff_time=TEXT,
    competition_id=TEXT,
    competition=TEXT,
    venue_id=TEXT,
    home_team_id=TEXT,
    home_team=TEXT,
    home_score=REAL,
    away_team_id=TEXT,
    away_team=TEXT,
    away_score=REAL,
    file_row=WHOLE,
    landed_at=INSTANT,
)

# Match file columns, excluding the match ID and the unreliable date and season.
MATCH_ATTRIBUTES = tuple(
    name
    for name in MATCH_DETAILS.names
    if name not in ("match_id", "date", "season", "file_row", "landed_at")
)

MATCH_FILE = subset(MATCH_DETAILS, ("match_id", "date", *MATCH_ATTRIBUTES))

# Measures per team per match, in source column order.
_TEAM_MEASURE_FIELDS = _fields(
    tries=WHOLE,
    penalty_tries=WHOLE,
    conversions=WHOLE,
    penalty_goals=WHOLE,
    drop_goals=WHOLE,
    red_cards=WHOLE,
    yellow_cards=WHOLE,
    entries_22m=WHOLE,
    conversion_22m=REAL,
    line_breaks=WHOLE,
    carries=WHOLE,
    kicks=WHOLE,
    post_contact_metres=REAL,
    dominant_tackles=WHOLE,
    tackles_made=WHOLE,
    tackles_missed=WHOLE,
    turnovers_won=WHOLE,
    tackle_turnover=WHOLE,
    tackle_offload_allowed=WHOLE,
    ruck_speed_0_3_pct=REAL,
    ruck_speed_3_6_pct=REAL,
    ruck_speed_6_plus_pct=REAL,
    rucks_won=WHOLE,
    clean_breaks=WHOLE,
    lineouts_won=WHOLE,
    passes=WHOLE,
    penalties_conceded=WHOLE,
    possession=REAL,
    total_scrums=WHOLE,
    scrums_won=WHOLE,
    tackles=WHOLE,
    total_lineouts=WHOLE,
    metres_carried=REAL,
    try_assists=WHOLE,
    turnovers=WHOLE,
    offloads=WHOLE,
)
TEAM_MEASURES = tuple(field.name for field in _TEAM_MEASURE_FIELDS)
TEAM_FILE = StructType(
    _fields(match_id=TEXT, team_id=TEXT, players=ArrayType(TEXT)) + _TEAM_MEASURE_FIELDS
)
TEAM_STATS = StructType(TEAM_FILE.fields + _fields(landed_at=INSTANT))

# Measures per player per match, in source column order. Similarly named columns such
# as `offloads` and `offload` come from two file layouts and are not merged.
_PLAYER_MEASURE_FIELDS = _fields(
    weight_kg=REAL,
    height_cm=REAL,
    carries=WHOLE,
    carries_per_minute=REAL,
    metres_carried=REAL,
    meters_run=REAL,
    runs=WHOLE,
    line_breaks=WHOLE,
    clean_breaks=WHOLE,
    defenders_beaten=WHOLE,
    offloads=WHOLE,
    offload=WHOLE,
    passes=WHOLE,
    try_assists=WHOLE,
    tries=WHOLE,
    points=WHOLE,
    kicks=WHOLE,
    kicks_from_hand=WHOLE,
    kick_percent_success=REAL,
    conversion_goals=WHOLE,
    penalty_goals=WHOLE,
    drop_goals_converted=WHOLE,
    tackles_made=WHOLE,
    tackles_completed=WHOLE,
    tackles_missed=WHOLE,
    missed_tackles=WHOLE,
    dominant_tackles=WHOLE,
    total_tackles_per_minute=REAL,
    tackles=WHOLE,
    lineouts_won=WHOLE,
    lineout_won_steal=WHOLE,
    total_lineouts=WHOLE,
    mauls_won=WHOLE,
    rucks_won=WHOLE,
    ruck_turnovers=WHOLE,
    turnovers_won=WHOLE,
    turnovers_lost=WHOLE,
    turnovers_conceded=WHOLE,
    turnover_knock_on=WHOLE,
    penalties_conceded=WHOLE,
    total_free_kicks_conceded=WHOLE,
    red_cards=WHOLE,
    yellow_cards=WHOLE,
)
PLAYER_MEASURES = tuple(field.name for field in _PLAYER_MEASURE_FIELDS)
PLAYER_FILE = StructType(
    _fields(
        player_id=TEXT,
        name=TEXT,
        player_name=TEXT,
        team=TEXT,
        team_id=TEXT,
        team_vs=TEXT,
        team_vs_id=TEXT,
        position=TEXT,
        match_id=TEXT,
        game_date=WHOLE,
        competition=TEXT,
        competition_id=TEXT,
    )
    + _PLAYER_MEASURE_FIELDS
    + _fields(want_team=TEXT, want_teamvs=TEXT)
)
PLAYER_STATS = StructType(PLAYER_FILE.fields + _fields(landed_at=INSTANT))

LANDING_FILES = _schema(
    path=TEXT, kind=TEXT, http_status=WHOLE, fetched_at=INSTANT, content=BinaryType()
)

FILE_SCHEMAS = {"match": MATCH_FILE, "team": TEAM_FILE, "player": PLAYER_FILE}

REFERENCE_TABLES = {
    "ref_team": _schema(
        team_id=TEXT,
        team_name=TEXT,
        nickname=TEXT,
        short_code=TEXT,
        year_formed=WHOLE,
        squad_size=WHOLE,
        club_captain=TEXT,
        mascot_name=TEXT,
        mascot_description=TEXT,
        home_shirt_details=TEXT,
        away_shirt_details=TEXT,
        third_strip_details=TEXT,
        kit_manufacturer=TEXT,
        main_shirt_sponsor=TEXT,
        premiership_titles=WHOLE,
        last_premiership_title=TEXT,
        european_champions_cup_titles=WHOLE,
        social_media_handle=TEXT,
        official_website=TEXT,
        chairperson=TEXT,
        director_of_rugby=TEXT,
        head_coach=TEXT,
        source_team_id=TEXT,
    ),
    "ref_stadium": _schema(
        stadium_id=TEXT,
        club_name=TEXT,
        stadium_name=TEXT,
        nickname=TEXT,
        venue_type=TEXT,
        city=TEXT,
        county=TEXT,
        postcode=TEXT,
        address=TEXT,
        latitude=REAL,
        longitude=REAL,
        capacity=WHOLE,
        pitch_surface=TEXT,
        year_opened=WHOLE,
    ),
    "ref_team_name_mapping": _schema(source_team_name=TEXT, team_id=TEXT),
    "ref_venue_team_mapping": _schema(venue_id=TEXT, team_id=TEXT),
    "ref_match_home_team_override": _schema(match_id=TEXT, team_id=TEXT),
    "ref_rounds": _schema(
        round_id=WHOLE,
        season=TEXT,
        competition=TEXT,
        round_type=TEXT,
        start_date=DAY,
        end_date=DAY,
    ),
    "ref_position": _schema(
        position_id=WHOLE,
        position=TEXT,
        position_description=TEXT,
        position_group=TEXT,
        position_unit=TEXT,
        shirt_number=TEXT,
    ),
}

INPUT_TABLES = {
    "match_registry": MATCH_REGISTRY,
    "match_details": MATCH_DETAILS,
    "team_stats": TEAM_STATS,
    "player_stats": PLAYER_STATS,
    "landing_files": LANDING_FILES,
    **REFERENCE_TABLES,
}

# Integer SQL expressions used to partition stored tables, which enables partition pruning on read.
BY_MONTH = "date_key div 100"
BY_SEASON = "(date_key - 800) div 10000"
FACT_PARTITIONS = {"fact_team_match": BY_MONTH, "fact_player_match": BY_SEASON}

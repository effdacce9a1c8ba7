"""Data quality check suites for each layer of the star schema."""

from ruckmart.config import Calendar, ScoringRules, Settings
from ruckmart.plans.dimensions import PRIMARY_HOME
from ruckmart.plans.models import INTERMEDIATE
from ruckmart.quality.checks import (
    WARN,
    Check,
    accepted,
    unique_combination,
    not_null,
    relationship,
    unique,
)
from ruckmart.schemas import REFERENCE_TABLES

# Accepted values for the manually maintained reference tables.
VENUE_TYPES = (PRIMARY_HOME, "Marquee Venue")
POSITION_UNITS = ("Forwards", "Backs", "Unknown")
POSITION_GROUPS = (
    "Front Row",
    "Second Row",
    "Back Row",
    "Half-Backs",
    "Centres",
    "Back Three",
    "Forwards Substitute",
    "Backs Substitute",
    "Unknown",
)


def reference_checks(calendar: Calendar) -> list[Check]:
    """Build primary key (first column), not-null and accepted-value checks for the reference tables."""
    required_columns = {
        name: schema.names for name, schema in REFERENCE_TABLES.items()
    } | {
        "ref_team": ["team_id", "team_name"],
        "ref_stadium": ["stadium_id", "club_name", "stadium_name", "venue_type"],
        "ref_position": [
            "position_id",
            "position",
            "position_description",
            "position_group",
            "position_unit",
        ],
    }
    checks = []
    for table, columns in required_columns.items():
        checks += unique(table, columns[0]) + not_null(table, *columns)
    return (
        checks
        + accepted("ref_stadium", "venue_type", values=VENUE_TYPES)
        + accepted("ref_rounds", "competition", values=calendar.competitions)
        + accepted("ref_position", "position_unit", values=POSITION_UNITS)
        + accepted("ref_position", "position_group", values=POSITION_GROUPS)
    )


def staging_checks() -> list[Check]:
    """Build key checks for the staging models. Duplicate players are a known source issue, so they only warn."""
    return (
        unique("stg_match_details", "match_id")
        + not_null("stg_match_details", "match_id", "date", "home_team", "away_team")
        + unique_combination("stg_team_stats", "match_id", "team_id")
        + not_null("stg_team_stats", "match_id", "team_id")
        + unique_combination("stg_player_stats", "match_id", "player_id", severity=WARN)
        + not_null("stg_player_stats", "match_id", "player_id")
    )


def intermediate_checks(rules: ScoringRules) -> list[Check]:
    """Build checks for the grain (one row per known club per match) and for accepted flag and points values."""
    bonus_columns = ("try_bonus_point", "losing_bonus_point")
    checks = []
    for model in INTERMEDIATE:
        checks += unique_combination(model, "match_id", "team_id") + not_null(
            model, "match_id", "team_id"
        )
    return (
        checks
        + not_null("team_match_stats", "date_key")
        + relationship("team_match_stats", "team_id", parent=("ref_team", "team_id"))
        + accepted("team_match_stats", "is_home", "is_away", values=("Y", "N"))
        + not_null("team_match_scores", "is_score_swapped")
        + accepted(
            "team_match_points",
            "match_points",
            values=(rules.loss_points, rules.draw_points, rules.win_points),
        )
        + not_null("team_match_points", *bonus_columns)
        + accepted("team_match_points", *bonus_columns, values=(0, 1))
    )


def mart_checks() -> list[Check]:
    """Build key and referential integrity checks. Null points only warn, because unplayed matches have none."""
    dimension_keys = {
        "dim_date": ("date_id", "date_day"),
        "dim_position": ("position_id",),
        "dim_stadium": ("stadium_key",),
        "dim_team": ("team_key", "team_id"),
        "dim_player": ("player_key",),
    }
    checks = []
    for dimension, columns in dimension_keys.items():
        checks += unique(dimension, *columns) + not_null(dimension, *columns)
    return (
        checks
        + relationship(
            "dim_team", "home_stadium_key", parent=("dim_stadium", "stadium_key")
        )
        + not_null("dim_player", "team_key", "primary_position_key")
        + relationship("dim_player", "team_key", parent=("dim_team", "team_key"))
        + unique_combination("fact_team_match", "match_id", "team_key")
        + not_null("fact_team_match", "team_key", "match_id", "date_key")
        + not_null("fact_team_match", "total_points", severity=WARN)
        + relationship("fact_team_match", "team_key", parent=("dim_team", "team_key"))
        + relationship("fact_team_match", "date_key", parent=("dim_date", "date_id"))
    )


def rule_checks() -> list[Check]:
    """Build one check per match rule, reported against the relation it validates."""
    relation_by_rule = {
        "two_teams": "fact_team_match",
        "one_home": "team_match_stats",
        "pair_sum": "team_match_points",
        "follows_scores": "team_match_points",
        "bonus_valid": "team_match_points",
    }
    return [
        Check(relation, rule, ("match_id",))
        for rule, relation in relation_by_rule.items()
    ]


def checks_by_layer(settings: Settings) -> dict[str, list[Check]]:
    """Return all checks, grouped by layer."""
    return {
        "reference": reference_checks(settings.calendar),
        "staging": staging_checks(),
        "intermediate": intermediate_checks(settings.scoring),
        "marts": mart_checks(),
        "rules": rule_checks(),
    }

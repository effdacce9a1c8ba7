"""Pipeline configuration: season scope, scoring rules and corrections for known source errors."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from pathlib import Path

# Placeholder id that the source assigns to all unidentified players.
UNIDENTIFIED_PLAYER = "00000000"

# Surrogate key of a dimension's Unknown row.
UNKNOWN_KEY = -1

# Report labels for a missing competition and for a rolled-up dimension.
UNKNOWN_COMPETITION = "unknown"
ALL_VALUES = "*"


@dataclass(frozen=True)
class SeasonScope:
    """A competition and date range. Both bounds are inclusive and interpreted as midnight."""

    competition_id: str = "1eeade4d"
    start: date = date(2025, 8, 1)
    end: date = date(2026, 7, 1)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the season ends on {self.end}, before it starts on {self.start}"
            )

    def __str__(self) -> str:
        return f"competition {self.competition_id} from {self.start} to {self.end}"


@dataclass(frozen=True)
class Calendar:
    """The range of the date dimension and the competitions whose rounds it can include."""

    start: date = date(2025, 1, 1)
    end: date = date(2026, 12, 31)
    competitions: Sequence[str] = ("League", "Shield", "Crown Cup")


@dataclass(frozen=True)
class ScoringRules:
    """Rules for calculating match scores and league points."""

    try_value: int = 5
    conversion_value: int = 2
    penalty_goal_value: int = 3
    drop_goal_value: int = 3
    penalty_try_value: int = 7

    # The source is inconsistent about whether `tries` includes penalty tries, so both uses are configurable.
    penalty_tries_in_derived_score: bool = False
    penalty_tries_in_try_bonus: bool = True

    # Maximum difference at which a reported score still matches the score derived from the stats.
    swap_tolerance: int = 2

    win_points: int = 4
    draw_points: int = 2
    loss_points: int = 0
    losing_bonus_margin: int = 7
    try_bonus_threshold: int = 4


@dataclass(frozen=True)
class Correction:
    """A replacement `value` for rows that match every column-value pair in `where`."""

    where: Mapping[str, str]
    value: str


@dataclass(frozen=True)
class PlayerCleaning:
    """Cleaning rules for manually verified errors in the player feed."""

    exclusions: tuple[Mapping[str, str], ...] = (
        {"player_id": "daa26ade", "team_id": "246eeb15"},
        {"player_id": UNIDENTIFIED_PLAYER, "name": "Team Total"},
    )
    name_corrections: tuple[Correction, ...] = (
        Correction(
            {"player_id": "afcb69ea", "name": "Jorvel Tannick"}, "Jorvel Annick"
        ),
        Correction(
            {"player_id": "8861a1f7", "name": "Bex Olmarrow"}, "Bexander Olmarrow"
        ),
        Correction(
            {"player_id": UNIDENTIFIED_PLAYER, "name": "TBC"}, "Unlisted Player"
        ),
    )
    # Unlike the corrections above, which staging applies on every read, these are written into the raw table.
    name_repairs: tuple[Correction, ...] = (
        Correction(
            {"name": "Davrin Keldersby", "team": "Bisjosfield Shrikes"}, "Davrin Kelder"
        ),
    )


@dataclass(frozen=True)
class Settings:
    """Scoring, cleaning and calendar settings used to build the models."""

    scoring: ScoringRules = ScoringRules()
    cleaning: PlayerCleaning = PlayerCleaning()
    calendar: Calendar = Calendar()

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Read `[scoring]`, `[cleaning]` and `[calendar]` tables. Omitted settings keep their defaults."""
        document = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_sections := document.keys() - {"scoring", "cleaning", "calendar"}:
            raise ValueError(
                f"unknown sections in {path}: {', '.join(sorted(unknown_sections))}"
            )
        return cls.from_document(document)

    @classmethod
    def from_document(cls, document: Mapping[str, Mapping]) -> Settings:
        """Build settings from nested dictionaries, as parsed from TOML or returned by `as_document`."""
        cleaning = {
            name: tuple(
                rules
                if name == "exclusions"
                else (Correction(**rule) for rule in rules)
            )
            for name, rules in document.get("cleaning", {}).items()
        }
        calendar = {
            name: date.fromisoformat(value) if isinstance(value, str) else value
            for name, value in document.get("calendar", {}).items()
        }
        return cls(
            ScoringRules(**document.get("scoring", {})),
            PlayerCleaning(**cleaning),
            Calendar(**calendar),
        )

    def as_document(self) -> dict:
        """Return the settings as a JSON-serializable dictionary."""
        document = asdict(self)
        document["calendar"] |= {
            "start": self.calendar.start.isoformat(),
            "end": self.calendar.end.isoformat(),
        }
        return document

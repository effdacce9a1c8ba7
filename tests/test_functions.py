"""Tests for column expressions and settings."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ruckmart.config import Correction, SeasonScope, Settings
from ruckmart.functions import dates, keys, numbers, squads, text
from ruckmart.operators.intervals import date_spine


def evaluate(spark, expression, schema, inputs):
    """Evaluate the expression for each input. Inputs must be tuples if the schema has multiple columns."""
    records = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(records, schema).select(expression).collect()
    ]


def test_parse_source_date_accepts_exactly_three_formats(spark):
    valid = {
        "2025-09-28": datetime(2025, 9, 28),
        "20240229": datetime(2024, 2, 29),
        "2025-09-28 02:30:00": datetime(2025, 9, 28, 2, 30),
    }
    invalid = [
        "2025-02-29",
        "2025-9-28",
        " 2025-09-28",
        "2025-09-28\n",
        "2025-09-28T02:30:00",
        "2025-09-28 24:00:00",
    ]
    invalid += ["2025-09-28 10:00:60", "2025", "28/09/2025", "00000101", "", None]
    parsed = evaluate(
        spark, dates.parse_source_date(F.col("x")), "x string", [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_date_from_key_accepts_only_valid_yyyymmdd(spark):
    inputs = [
        20240229,
        15821010,
        20250229,
        20251301,
        2025104,
        120251004,
        0,
        -20251004,
        None,
    ]
    parsed = evaluate(spark, dates.date_from_key(F.col("x")), "x long", inputs)
    assert parsed == [date(2024, 2, 29), date(1582, 10, 10), *[None] * 7]


def test_calendar_attributes_match_python_datetime(spark):
    day = F.col("day")
    calendar_df = date_spine(
        spark, date(1999, 1, 1), date(2029, 12, 31), "day"
    ).withColumns(
        {
            **dates.calendar_attributes(day),
            "key": dates.date_key(day),
            "season": dates.season_of(day),
        }
    )
    for row in calendar_df.collect():
        assert (
            f"{row.key} {row.month_name} {row.day_name} {row.week_of_year:02}"
            == f"{row.day:%Y%m%d %B %A %U}"
        )
        assert (row.day_of_week, row.is_weekend) == (
            row.day.isoweekday() % 7 + 1,
            row.day.weekday() >= 5,
        )
        assert row.season == row.day.year - (row.day.month < 8)


def test_surrogate_keys_are_deterministic_and_propagate_nulls(spark):
    inputs = [("alpha", 7), ("alpha", None)]
    assert (
        evaluate(spark, keys.surrogate_key("a"), "a string, b int", inputs)
        == [198567651995485691] * 2
    )
    assert evaluate(spark, keys.surrogate_key("a", "b"), "a string, b int", inputs) == [
        956296858483761309,
        None,
    ]


def test_unordered_pair_variants_differ_in_null_handling(spark):
    def evaluate_pairs(func):
        pair_col = F.array(*func(F.col("a"), F.col("b")))
        return evaluate(
            spark, pair_col, "a int, b int", [(2, 1), (None, 1), (1, None), (1, 1)]
        )

    assert evaluate_pairs(keys.unordered_pair) == [[1, 2], [None, 1], [None, 1], [1, 1]]
    assert evaluate_pairs(keys.known_unordered_pair) == [
        [1, 2],
        [None, None],
        [None, None],
        [1, 1],
    ]


def test_short_name_ends_at_first_space(spark):
    names = ["Ash Vale RFC", "Birch", " Cedar", None]
    assert evaluate(spark, text.short_name(F.col("x")), "x string", names) == [
        "Ash",
        "Birch",
        "",
        None,
    ]


def test_normalize_unicode_converts_to_nfc(spark):
    normalized = evaluate(
        spark,
        text.normalize_unicode(F.col("x"), "NFC"),
        "x string",
        ["Zoe\u0301", "Zoé", None],
    )
    assert normalized == ["Zoé", "Zoé", None]


def test_squad_functions_distinguish_empty_from_null(spark):
    inputs = [["b", None, "00000000", "b"], [], None]

    def evaluate_squads(func):
        return evaluate(spark, func(F.col("x")), "x array<string>", inputs)

    assert evaluate_squads(squads.squad_to_json) == [
        '["b",null,"00000000","b"]',
        "[]",
        None,
    ]
    assert evaluate_squads(squads.named_players) == [["b", "00000000"], [], None]
    assert evaluate_squads(squads.identified_players) == [["b"], [], None]


def test_great_circle_distance(spark):
    point_type = "struct<latitude: double, longitude: double>"
    point_pairs = [
        ((0.0, 0.0), (0.0, 180.0)),
        ((10.0, 5.0), (10.0, 5.0)),
        ((math.nan, 0.0), (1.0, 1.0)),
        (None, (1.0, 1.0)),
    ]
    distances = evaluate(
        spark,
        numbers.great_circle_km(F.col("a"), F.col("b")),
        f"a {point_type}, b {point_type}",
        point_pairs,
    )
    assert distances == [pytest.approx(math.pi * 6371), 0.0, None, None]


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "scoring.losing_bonus_margin = 5\n"
        "calendar.end = 2027-06-30\n"
        "cleaning.name_corrections = [{where = {player_id = 'p1'}, value = 'Right'}]\n"
    )
    settings = Settings.from_toml(str(path))
    assert (settings.scoring.losing_bonus_margin, settings.scoring.win_points) == (5, 4)
    assert settings.calendar.end == date(2027, 6, 30)
    assert settings.cleaning.name_corrections == (
        Correction({"player_id": "p1"}, "Right"),
    )
    assert settings.cleaning.exclusions == Settings().cleaning.exclusions


def test_settings_file_rejects_unknown_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("scorring.win_points = 3\n")
    with pytest.raises(ValueError, match="scorring"):
        Settings.from_toml(str(path))


def test_season_scope_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        SeasonScope("league", date(2026, 8, 1), date(2026, 7, 1))

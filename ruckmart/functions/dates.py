"""Source date parsing, date keys and calendar attributes. All are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_START_MONTH = 8

_SOURCE_DATE_PATTERN = (
    r"\A(?!0000)(\d{8}|\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)\z"
)


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal, matching the source's naive UTC timestamps."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_source_date(text: Column) -> Column:
    """Parse `YYYY-MM-DD`, `YYYY-MM-DD HH:MM:SS` or `YYYYMMDD`. Return null for other formats and invalid dates."""
    iso_text = F.regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return F.when(text.rlike(_SOURCE_DATE_PATTERN), iso_text.try_cast("timestamp_ntz"))


def date_from_key(key: Column) -> Column:
    """Convert an eight-digit `YYYYMMDD` key to a date, or null if the key is invalid."""
    year = F.when(key.between(10_000_101, 99_991_231), F.floor(key / 10_000))
    date_parts = (
        part.cast("int") for part in (year, F.floor(key / 100) % 100, key % 100)
    )
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(*date_parts, *midnight).cast("date")


def date_key(date_col: Column) -> Column:
    """Convert a date to a numeric `YYYYMMDD` key."""
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("long")


def season_of(date_col: Column) -> Column:
    """Return the start year of the season containing the date."""
    return F.year(F.add_months(date_col.cast("date"), 1 - SEASON_START_MONTH)).cast(
        "long"
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return date dimension attributes. Weeks start on Sunday; days before the year's first Sunday are week 0."""
    weekday = F.dayofweek(date_col)
    return {
        "year": F.year(date_col).cast("long"),
        "quarter": F.quarter(date_col).cast("long"),
        "month": F.month(date_col).cast("long"),
        "month_name": F.date_format(date_col, "MMMM"),
        "week_of_year": F.floor((F.dayofyear(date_col) + 7 - weekday) / 7),
        "day_of_week": weekday.cast("long"),
        "day_name": F.date_format(date_col, "EEEE"),
        "is_weekend": weekday.isin(1, 7),
    }

"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_finite(value: Column) -> Column:
    """Return whether a value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def pooled_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of sums over rows where both values are non-null; null if none exist or the divisor is 0."""
    both_not_null = numerator.isNotNull() & denominator.isNotNull()
    return F.try_divide(
        F.sum(F.when(both_not_null, numerator)),
        F.sum(F.when(both_not_null, denominator)),
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two structs of `latitude` and `longitude` in degrees."""
    delta_lat = F.radians(destination["latitude"] - origin["latitude"])
    delta_lon = F.radians(destination["longitude"] - origin["longitude"])
    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    haversine = F.pow(F.sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        F.sin(delta_lon / 2), 2
    )
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.when(is_finite(haversine), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))

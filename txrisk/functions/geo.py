"""Great-circle distance and impossible-travel detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

# Mean Earth radius, airliner speed, and the time and distance thresholds for near-simultaneous transactions.
EARTH_RADIUS_KM = 6371.0
MAX_SPEED_KMH = 800.0
SIMULTANEOUS_THRESHOLD_S = 1.0
MAX_SIMULTANEOUS_KM = 0.5


def haversine_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the great-circle distance in km between two points given in degrees; null if either is missing."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = haversine(to_lat - from_lat) + cos_lat_product * haversine(
        to_lon - from_lon
    )
    # Clamp to [0, 1]: floating-point error can push the value just above 1 for antipodal points.
    hav_angle = when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(hav_angle))


def speed_kmh(distance_km: Column, elapsed_s: Column) -> Column:
    """Return the average speed in km/h; null if the elapsed time is zero."""
    return try_divide(distance_km, elapsed_s / 3600)


def impossible_travel(distance_km: Column, elapsed_s: Column) -> Column:
    """Return 1 if speed (or distance, for near-simultaneous events) exceeds its limit; 0 otherwise or if unknown."""
    too_far = distance_km > MAX_SIMULTANEOUS_KM
    too_fast = speed_kmh(distance_km, elapsed_s) > MAX_SPEED_KMH
    is_impossible = when(elapsed_s < SIMULTANEOUS_THRESHOLD_S, too_far).otherwise(
        too_fast
    )
    return coalesce(is_impossible, lit(False)).cast("long")

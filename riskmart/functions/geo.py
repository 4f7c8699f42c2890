"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def on_globe(latitude: Column, longitude: Column) -> Column:
    """True for coordinates within the globe's limits; false if one is missing."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def distance_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Great-circle distance, equally exact for near and for opposite points."""
    a, b, turn = F.radians(latitude_a), F.radians(latitude_b), F.radians(longitude_b - longitude_a)
    across = F.hypot(F.cos(b) * F.sin(turn), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn))
    return EARTH_RADIUS_KM * F.atan2(across, F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn))

"""Distances between (latitude, longitude) points, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the sphere used for great-circle distances, in statute miles.
EARTH_RADIUS_MILES = 3958.747716


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles; null when any coordinate is null."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlon = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    d = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    # least() skips nulls, so a null coordinate must give null explicitly.
    return F.when(h.isNotNull(), d)


def planar_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in raw degrees."""
    dlat = lat2.cast("double") - lat1.cast("double")
    dlon = lon2.cast("double") - lon1.cast("double")
    return F.sqrt(dlat * dlat + dlon * dlon)


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """The point on the unit sphere; chord length between two is monotone in great-circle distance."""
    p, l = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def chord_to_miles(chord: float) -> float:
    return 2 * EARTH_RADIUS_MILES * math.asin(min(1.0, chord / 2))

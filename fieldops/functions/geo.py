"""Great-circle distance and the "has a GPS fix" rule, as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371000.0

# Radius of a visit's geofence when the form leaves it empty, in metres.
DEFAULT_GEOFENCE_RADIUS_M = 150.0


def is_set(c: Column) -> Column:
    """A coordinate counts only when present and non-zero (a failed read is 0)."""
    return c.isNotNull() & (c != F.lit(0.0))


def has_fix(*coords: Column) -> Column:
    """True when every coordinate is set; never NULL."""
    cond = F.lit(True)
    for c in coords:
        cond = cond & F.coalesce(is_set(c), F.lit(False))
    return cond


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees.

    The inner term is clamped to 1 so rounding can never push asin out of its
    domain for antipodal points.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def fix_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance when all four coordinates are set, else 0.0 (never NULL)."""
    return F.when(has_fix(lat1, lon1, lat2, lon2),
                  haversine_m(lat1, lon1, lat2, lon2)).otherwise(F.lit(0.0))


# Cubes finer than this (2^-20 of the Earth's radius, about 6 m) are not made.
_FINEST_LEVEL = 20


def _axes(lat: Column, lon: Column) -> list[Column]:
    """Place on the unit sphere."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def cube_at(lat: Column, lon: Column, level: Column) -> Column:
    """The cube with edges of 2^-level Earth radii that holds a point."""
    return F.struct(*[F.floor(x * F.pow(F.lit(2.0), level)).alias(n) for n, x in zip("xyz", _axes(lat, lon))])


def circle_level(radius_m: Column) -> Column:
    """The level whose cubes are just wider than a circle, so that it meets at most eight."""
    return F.least(F.floor(-F.log2(4 * _reach(radius_m))) + 1, F.lit(_FINEST_LEVEL)).cast("int")


def circle_cubes(lat: Column, lon: Column, radius_m: Column) -> Column:
    """All cubes of the circle's level that hold a point of it.

    Cubes in space need no special case at the poles or the date line, and the
    straight line between two points grows with their distance on the ground.
    """
    size, reach = F.pow(F.lit(2.0), circle_level(radius_m)), _reach(radius_m)
    x, y, z = [F.sequence(F.floor((a - reach) * size), F.floor((a + reach) * size)) for a in _axes(lat, lon)]
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(
        z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z")))))))


def _reach(radius_m: Column) -> Column:
    """Straight line to a circle's edge in Earth radii, a few millimetres longer against rounding."""
    return 2 * F.sin(F.least(radius_m / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2))) + 1e-9

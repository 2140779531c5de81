"""The grid search for sites against a comparison of every point with every site."""

from __future__ import annotations

import math
import random

from fieldops.functions.geo import EARTH_RADIUS_M
from fieldops.operators.attendance import nearest_site


def metres(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(a, 1.0)))


def test_nearest_site_matches_all_pairs(spark):
    """Circles from nothing to the whole Earth, at the poles, over the date line and in towns."""
    rng = random.Random(3)
    centres = [(40.4, -3.7), (89.999, 10.0), (-89.9995, -170.0), (10.0, 179.9999), (0.001, 0.001)]
    near = lambda spread: [c + rng.gauss(0, spread) for c in rng.choice(centres)]
    sites = [("t%d" % (i % 2), i, f"s{i}", *near(0.01), rng.choice((0.0, 5.0, 80.0, 300.0, 2000.0))) for i in range(150)]
    sites += [("t0", 200, "land", 40.0, -3.0, 900_000.0), ("t1", 201, "all", 5.0, 5.0, 3e7), ("t0", 202, "none", 40.4, -3.7, None),
              ("t0", 203, "unset", 0.0, 0.0, 9e9), ("t0", 204, "nowhere", None, 1.0, 50.0), ("t0", 205, "below", 40.4, -3.7, -1.0)]
    sites += [("t0", 300, "twin", *sites[0][3:])]
    points = [(i, "t%d" % (i % 3), *near(0.01)) for i in range(600)] + [(i, "t0", *sites[i - 600][3:5]) for i in range(600, 700, 2)]
    points += [(900, "t0", None, 1.0), (901, "t0", 0.0, 5.0), (902, "t1", -5.0, -175.0)]
    got = nearest_site(spark.createDataFrame(points, "n long, tenant_id string, lat double, lon double"),
                       spark.createDataFrame(sites, "tenant_id string, id long, name string, latitude double, longitude double, radius double"),
                       "lat", "lon", "n").collect()
    usable = [s for s in sites if s[3] and s[4] and s[5] is not None]
    wanted = {}
    for n, tenant, lat, lon in points:
        inside = [(d, s[1]) for s in usable if s[0] == tenant and lat and lon and (d := metres(lat, lon, s[3], s[4])) <= s[5]]
        wanted[n] = min(inside)[1] if inside else None
    assert {r.n: r.site_id for r in got} == wanted and len(got) == len(points)
    assert len(set(wanted.values())) > 40


def test_no_sites(spark):
    points = spark.createDataFrame([(1, "t", 1.0, 1.0)], "n long, tenant_id string, lat double, lon double")
    sites = spark.createDataFrame([], "tenant_id string, id long, name string, latitude double, longitude double, radius double")
    assert [r.site_id for r in nearest_site(points, sites, "lat", "lon", "n").collect()] == [None]

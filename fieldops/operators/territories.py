"""Compact sales territories: each tenant's customers grouped around centres."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldops.functions.geo import has_fix

METRES_PER_DEGREE = 111_320.0
_CENTRES = "tenant_id string, centres array<struct<x:double,y:double>>"
# Grid cells that sum up a tenant's customers at most, and the sides they may have in metres.
MAX_CELLS = 200_000
CELL_SIDES = [2.0 ** i for i in range(3, 21)]


def _nearest(points: DataFrame, centres: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """Points with ``near``: squared distance and index of the nearest centre."""
    table = points.sparkSession.createDataFrame(list(centres.items()), _CENTRES)
    square = lambda c: (F.col("x") - c["x"]) * (F.col("x") - c["x"]) + (F.col("y") - c["y"]) * (F.col("y") - c["y"])
    return points.join(table, "tenant_id").withColumn(
        "near", F.array_min(F.transform("centres", lambda c, i: F.struct(square(c).alias("d"), i.alias("i")))))


def _moved_centres(rows: list, k: int) -> tuple[list[tuple[float, float]], float]:
    """A tenant's next centres and how far they moved (infinite when one is new).

    Each centre goes to the mean of its customers.  While there are fewer than
    ``k``, the farthest customers of the widest territories become centres;
    a territory whose customers share one point can't be divided.
    """
    centres = [(r.x, r.y) for r in rows]
    wide = sorted((r for r in rows if r.divisible), key=lambda r: (-r.farthest.d, r.farthest.x, r.farthest.y))
    new = [(r.farthest.x, r.farthest.y) for r in wide[:k - len(centres)]]
    moved = max(math.dist((r.x, r.y), (r.was.x, r.was.y)) for r in rows)
    return centres + new, math.inf if new else moved


def _territories_of_cells(cells: pd.DataFrame, centres: list[tuple[float, float]]) -> list[Row]:
    """What ``_moved_centres`` needs of each territory, over the grid cells of one tenant."""
    x, y, n = (cells[c].to_numpy() for c in ("x", "y", "n"))
    least, near = np.full(len(x), np.inf), np.zeros(len(x), dtype=int)
    for i, (cx, cy) in enumerate(centres):
        square = (x - cx) ** 2 + (y - cy) ** 2
        near[square < least] = i
        least = np.minimum(least, square)
    rows = []
    for i in np.unique(near):
        own = np.flatnonzero(near == i)
        far = own[least[own].argmax()]
        rows.append(Row(x=float(np.average(x[own], weights=n[own])), y=float(np.average(y[own], weights=n[own])),
                        was=Row(x=centres[i][0], y=centres[i][1]),
                        farthest=Row(d=float(least[far]), x=float(x[far]), y=float(y[far])),
                        divisible=bool(np.ptp(x[own]) or np.ptp(y[own]))))
    return rows


def _settled_on_cells(k: int, tolerance_m: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fn(cells: pd.DataFrame) -> pd.DataFrame:
        centres = [(float(np.average(cells["x"], weights=cells["n"])), float(np.average(cells["y"], weights=cells["n"])))]
        while True:
            rows = _territories_of_cells(cells, centres)
            moved, distance = _moved_centres(rows, k)
            if distance <= tolerance_m and len(rows) == len(centres):
                return pd.DataFrame(centres, columns=["x", "y"]).assign(tenant_id=cells["tenant_id"].iloc[0])
            centres = moved
    return fn


def _first_centres(points: DataFrame, k: int, tolerance_m: float) -> dict[str, list[tuple[float, float]]]:
    """Centres that fit the mean points of small grid cells, weighted by their customers.

    Each tenant's cells are the smallest of which it fills at most about
    ``MAX_CELLS``, so one task settles them however many customers there are.
    """
    cell = lambda side: F.struct(F.floor(F.col("x") / side).alias("x"), F.floor(F.col("y") / side).alias("y"))
    side = F.coalesce(*(F.when(F.approx_count_distinct(cell(s)) <= MAX_CELLS, F.lit(s)) for s in CELL_SIDES))
    cells = (points.join(points.groupBy("tenant_id").agg(side.alias("side")), "tenant_id")
             .groupBy("tenant_id", cell(F.col("side")).alias("cell"))
             .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n")))
    centres = defaultdict(list)
    for r in (cells.select("tenant_id", "x", "y", "n").groupBy("tenant_id")
              .applyInPandas(_settled_on_cells(k, tolerance_m), "tenant_id string, x double, y double").collect()):
        centres[r.tenant_id].append((r.x, r.y))
    return dict(centres)


def sales_territories(partners: DataFrame, k: int = 12, tolerance_m: float = 10.0) -> DataFrame:
    """Divide each tenant's customers with a known location into ``k`` territories,
    or as many as there are distinct points if fewer.

    Every customer belongs to the nearest centre, and every centre lies within
    ``tolerance_m`` of its customers' mean point.  The centres first settle on grid
    cells, which takes many steps but no pass over the customers.  Then each pass
    assigns all customers and averages them per territory, partition by partition,
    until the centres stand; only these, ``k`` a tenant, pass through the driver.
    """
    lat, lon = F.col("partner_latitude"), F.col("partner_longitude")
    located = partners.where(has_fix(lat, lon)).select(
        "tenant_id", F.col("id").alias("partner_id"), lat.alias("lat"), lon.alias("lon"))
    scale = located.groupBy("tenant_id").agg((METRES_PER_DEGREE * F.cos(F.radians(F.avg("lat")))).alias("x_scale"))
    points = (located.join(scale, "tenant_id")
              .select("tenant_id", "partner_id", "x_scale", (F.col("lon") * F.col("x_scale")).alias("x"),
                      (F.col("lat") * METRES_PER_DEGREE).alias("y")).checkpoint())
    centres = _first_centres(points, k, tolerance_m / 10)
    unsettled = dict(centres)
    while unsettled:
        found = (_nearest(points, unsettled).groupBy("tenant_id", "near.i")
                 .agg(F.avg("x").alias("x"), F.avg("y").alias("y"),
                      F.first(F.get("centres", F.col("near.i"))).alias("was"),
                      F.max(F.struct("near.d", "x", "y")).alias("farthest"),
                      ((F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))).alias("divisible")).collect())
        found_of = defaultdict(list)
        for r in sorted(found, key=lambda r: r.i):
            found_of[r.tenant_id].append(r)
        for tenant, rows in found_of.items():
            moved, distance = _moved_centres(rows, k)
            if distance <= tolerance_m and len(rows) == len(centres[tenant]):
                del unsettled[tenant]
            else:
                centres[tenant] = unsettled[tenant] = moved
    centre = F.get("centres", F.col("near.i"))
    return _nearest(points, centres).select(
        "tenant_id", "partner_id", (F.col("near.i") + 1).alias("territory"),
        (centre["y"] / METRES_PER_DEGREE).alias("centre_latitude"),
        (centre["x"] / F.col("x_scale")).alias("centre_longitude"))

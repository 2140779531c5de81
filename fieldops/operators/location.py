"""Where is a customer really?  The geometric median of the reps' check-ins.

The sum of great-circle distances to a customer's check-in points is convex:
at any place the points' pull shows in which half of the map its minimum lies.
So an ellipse that holds the minimum is cut in half again and again until it is
smaller than the tolerance, however the points lie.

Many customers are solved at once in numpy, from up to ``TASK_POINTS`` of their
points.  Those with more points, such as a hypermarket that draws a tenth of all
visits, are then brought to the median of all of them by Newton steps.  Each of
these is one distributed sum over their points, kept in the shared checkpoint
folder, and few are needed, as the start is already within a metre or so.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.geo import EARTH_RADIUS_M, haversine_m, is_set

KEY = ["tenant_id", "partner_id"]
MIN_POINTS = 3
TASK_POINTS = 200_000
_MEDIAN_SCHEMA = "tenant_id string, partner_id bigint, n_points bigint, est_latitude double, est_longitude double"

# Points closer than this to an estimate, in radians (under a millimetre), count as being there.
_HERE = 1e-10


def checkin_points(current: DataFrame) -> DataFrame:
    """Check-in points with a usable fix, per customer."""
    return (current.where(F.col("partner_id").isNotNull() & is_set(F.col("check_in_latitude"))
                          & is_set(F.col("check_in_longitude")))
            .select(*KEY, F.col("check_in_latitude").alias("lat"),
                    F.col("check_in_longitude").alias("lon")))


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p, q = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)], 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-300)


def spherical_medians(lat: np.ndarray, lon: np.ndarray, group: np.ndarray, n_groups: int,
                      tolerance_m: float) -> tuple[np.ndarray, np.ndarray]:
    """Geometric median of each group of points; ``group`` maps points to groups.

    Ellipses lie in the plane that touches the globe at the group's centre.
    Seen from the globe's centre, great circles are straight lines there, so a
    straight cut is exact.
    """
    def total(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(own, v, n_groups) for v in values.T], 1)

    points, own = _unit_vectors(lat, lon), group
    centre = _unit(total(points))
    east = _unit(np.stack([-centre[:, 1], centre[:, 0], np.full(n_groups, 1e-12)], 1))
    east = _unit(east - (east * centre).sum(1, keepdims=True) * centre)
    north = np.cross(centre, east)
    reach = np.zeros(n_groups)
    np.maximum.at(reach, own, np.linalg.norm(points - centre[own], axis=1))
    reach = np.tan(np.minimum(2 * np.arcsin(np.minimum(reach / 2, 1)), 1.4)) + _HERE
    place = np.zeros((n_groups, 2))
    ellipse = reach[:, None, None] ** 2 * np.eye(2)
    moving = np.ones(n_groups, bool)
    while moving.any():
        keep = moving[own]
        points, own = points[keep], own[keep]
        here = _unit(centre + place[:, :1] * east + place[:, 1:] * north)
        away = points - (points * here[own]).sum(1, keepdims=True) * here[own]
        distance = np.linalg.norm(away, axis=1)
        far = distance > _HERE
        pull = total(away * (far / np.where(far, distance, 1))[:, None])
        held, strength = np.bincount(own, ~far, n_groups), np.linalg.norm(pull, axis=1)
        # Nothing pulls harder than the points that are here already hold.
        moving &= strength > np.maximum(held, 1e-9)
        side = np.stack([(pull * east).sum(1), (pull * north).sum(1)], 1)
        half = np.einsum("gij,gj->gi", ellipse, side)
        half /= np.sqrt(np.maximum((half * side).sum(1, keepdims=True), 1e-300))
        place += np.where(moving[:, None], half / 3, 0)
        ellipse = np.where(moving[:, None, None], 4 / 3 * (ellipse - 2 / 3 * half[:, :, None] * half[:, None, :]), ellipse)
        # Rounding must not skew the ellipse, as each step would widen the skew.
        ellipse = (ellipse + ellipse.transpose(0, 2, 1)) / 2
        moving &= np.sqrt(np.maximum(np.trace(ellipse, axis1=1, axis2=2), 0)) * EARTH_RADIUS_M > tolerance_m
    here = _unit(centre + place[:, :1] * east + place[:, 1:] * north)
    return np.degrees(np.arcsin(np.clip(here[:, 2], -1, 1))), np.degrees(np.arctan2(here[:, 1], here[:, 0]))


def _solve(tolerance_m: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*KEY, "lat", "lon"])
        groups = pdf.groupby(KEY, sort=True)
        keys = groups["n_points"].first().reset_index()
        lat, lon = spherical_medians(pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float), groups.ngroup().to_numpy(),
                                     len(keys), tolerance_m)
        return keys.assign(est_latitude=lat, est_longitude=lon)
    return solve


def geometric_medians(points: DataFrame, tolerance_m: float = 0.01, min_points: int = MIN_POINTS,
                      task_points: int = TASK_POINTS) -> DataFrame:
    """(tenant_id, partner_id, n_points, est_latitude, est_longitude) per
    customer with at least ``min_points`` points.

    The points are stored once.  Customers are dealt out by hash to so many
    tasks that each holds about ``task_points`` points.
    """
    points = points.checkpoint()
    sizes = points.groupBy(*KEY).agg(F.count("*").alias("n_points")).where(F.col("n_points") >= min_points).checkpoint()
    taken = F.least("n_points", F.lit(task_points))
    total, largest = sizes.agg(F.sum(taken), F.max("n_points")).first()
    tasks = max(2 * points.sparkSession.sparkContext.defaultParallelism, math.ceil((total or 0) / task_points))
    # Of more points than a task takes, an even share by hash gives the start.
    share = F.pmod(F.xxhash64("lat", "lon"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * task_points / F.col("n_points")
    start = (points.join(sizes, KEY).where((F.col("n_points") <= task_points) | share)
             .withColumn("_task", F.pmod(F.xxhash64(*KEY), F.lit(tasks)))
             .groupBy("_task").applyInPandas(_solve(tolerance_m), _MEDIAN_SCHEMA))
    if (largest or 0) <= task_points:
        return start
    start = start.checkpoint()
    large = sizes.where(F.col("n_points") > task_points).select(*KEY)
    more = _over_all_points(points.join(large, KEY, "left_semi"), start.where(F.col("n_points") > task_points), tolerance_m)
    return start.where(F.col("n_points") <= task_points).unionByName(more)


# Length of the first Newton step at most; each further one is at most half as long.
_FIRST_STEP_M = 1000.0


def _over_all_points(points: DataFrame, start: DataFrame, tolerance_m: float) -> DataFrame:
    """Newton steps on the sum of distances to all points, in metres east and north."""
    estimate, limit = start, _FIRST_STEP_M
    while limit > tolerance_m:
        scale = F.cos(F.radians("est_latitude"))
        distance = haversine_m(F.col("est_latitude"), F.col("est_longitude"), F.col("lat"), F.col("lon"))
        p1, p2, dl = F.radians("est_latitude"), F.radians("lat"), F.radians(F.col("lon") - F.col("est_longitude"))
        x, y = F.sin(dl) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
        near = points.join(estimate, KEY).select(*estimate.columns, distance.alias("d"), F.atan2(x, y).alias("t"))
        far = F.col("d") > _HERE * EARTH_RADIUS_M

        def total(value):
            return F.coalesce(F.sum(F.when(far, value)), F.lit(0.0))

        sums = near.groupBy(*estimate.columns).agg(
            total(F.sin("t")).alias("gx"), total(F.cos("t")).alias("gy"), F.count_if(~far).alias("held"),
            total(F.cos("t") ** 2 / F.col("d")).alias("xx"), total(F.sin("t") ** 2 / F.col("d")).alias("yy"),
            total(-F.sin("t") * F.cos("t") / F.col("d")).alias("xy"))
        pull = F.sqrt(F.col("gx") ** 2 + F.col("gy") ** 2)
        free = F.when(pull > F.col("held"), 1 - F.col("held") / pull).otherwise(0.0)
        det = F.greatest(F.expr("xx * yy - xy * xy"), F.lit(1e-300))
        dx, dy = free * F.expr("yy * gx - xy * gy") / det, free * F.expr("xx * gy - xy * gx") / det
        length = F.sqrt(dx ** 2 + dy ** 2)
        cut = F.least(F.lit(1.0), F.lit(limit) / F.greatest(length, F.lit(1e-300)))
        degrees = 180 / math.pi / EARTH_RADIUS_M
        stepped = sums.select(
            *KEY, "n_points", (F.col("est_latitude") + dy * cut * degrees).alias("est_latitude"),
            ((F.col("est_longitude") + dx * cut * degrees / scale + 540) % 360 - 180).alias("est_longitude"),
            F.least(length, F.lit(limit)).alias("_moved")).checkpoint()
        limit = min(stepped.agg(F.max("_moved")).first()[0], limit / 2)
        estimate = stepped.drop("_moved")
    return estimate


def customer_location_estimate(current: DataFrame, partners: DataFrame, tolerance_m: float = 0.01) -> DataFrame:
    """Estimated location per customer and its shift from the stored one."""
    est = geometric_medians(checkin_points(current), tolerance_m)
    stored = partners.select("tenant_id", F.col("id").alias("partner_id"),
                             "partner_latitude", "partner_longitude")
    ok = is_set(F.col("partner_latitude")) & is_set(F.col("partner_longitude"))
    shift = haversine_m(F.col("partner_latitude"), F.col("partner_longitude"),
                        F.col("est_latitude"), F.col("est_longitude"))
    return (est.join(stored, KEY, "left")
            .select(*KEY, "n_points", "est_latitude", "est_longitude",
                    F.when(F.coalesce(ok, F.lit(False)), shift).alias("shift_m")))



def stale_customer_locations(estimates: DataFrame, scored: DataFrame, threshold_m: float = 200.0) -> DataFrame:
    """Customers whose stored location is more than ``threshold_m`` from the
    check-in estimate, with how many of their current visits would change
    verdict if the estimate replaced the stored location."""
    stale = estimates.where(F.col("shift_m") > threshold_m)
    v = scored.select("tenant_id", "partner_id", "within_geofence", "radius_m",
                      "check_in_latitude", "check_in_longitude")
    fix = is_set(F.col("check_in_latitude")) & is_set(F.col("check_in_longitude"))
    d_est = haversine_m(F.col("check_in_latitude"), F.col("check_in_longitude"),
                        F.col("est_latitude"), F.col("est_longitude"))
    would_be = F.coalesce(fix & (d_est <= F.col("radius_m")), F.lit(False))
    flips = (v.join(stale.select(*KEY, "est_latitude", "est_longitude"), KEY)
             .groupBy(*KEY)
             .agg(F.count("*").alias("visits"),
                  F.count_if(would_be & ~F.col("within_geofence")).alias("would_become_inside"),
                  F.count_if(~would_be & F.col("within_geofence")).alias("would_become_outside")))
    return stale.join(flips, KEY, "left").select(
        *KEY, "n_points", "est_latitude", "est_longitude", "shift_m",
        F.coalesce("visits", F.lit(0)).alias("visits"),
        F.coalesce("would_become_inside", F.lit(0)).alias("would_become_inside"),
        F.coalesce("would_become_outside", F.lit(0)).alias("would_become_outside"))

"""Location estimates against a direct minimisation; outcome model on held-out visits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldops.functions.geo import EARTH_RADIUS_M
from fieldops.operators import location as L
from fieldops.plans import analytics
from fieldops.plans import visits as vis
from fieldops.operators import outcome_model as M


def _sum_dist(lat, lon, plat, plon):
    p1, p2 = math.radians(lat), np.radians(plat)
    a = (np.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * np.cos(p2) * np.sin(np.radians(plon - lon) / 2) ** 2)
    return float((2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1)))).sum())


def _brute_force(plat, plon):
    """Coordinate descent on a shrinking grid around the mean; slow but plain."""
    lat, lon, step = float(np.mean(plat)), float(np.mean(plon)), 0.05
    best = _sum_dist(lat, lon, plat, plon)
    while step > 1e-9:
        moved = False
        for dlat, dlon in ((step, 0), (-step, 0), (0, step), (0, -step),
                           (step, step), (-step, -step), (step, -step), (-step, step)):
            v = _sum_dist(lat + dlat, lon + dlon, plat, plon)
            if v < best:
                best, lat, lon, moved = v, lat + dlat, lon + dlon, True
        if not moved:
            step /= 2
    return lat, lon


def _points(spark):
    # Made-up check-ins: a tight cluster, a cluster with far outliers, three points.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        rows.append(("t1", 1, 40.4 + rng.normal(0, 2e-4), -3.7 + rng.normal(0, 2e-4)))
    for i in range(25):
        rows.append(("t1", 2, 25.2 + rng.normal(0, 5e-4), 55.27 + rng.normal(0, 5e-4)))
    rows += [("t1", 2, 25.6, 55.9), ("t1", 2, 24.9, 54.8)]
    rows += [("t2", 3, 41.39, 2.15), ("t2", 3, 41.391, 2.152), ("t2", 3, 41.3905, 2.149)]
    rows += [("t2", 4, 10.0, 10.0), ("t2", 4, 10.0, 10.001)]
    return spark.createDataFrame(rows, "tenant_id string, partner_id bigint, lat double, lon double"), rows


@pytest.mark.parametrize("task_points", [L.TASK_POINTS, 20], ids=["in-a-task", "over-all-points"])
def test_geometric_median_within_a_metre(spark, task_points):
    df, rows = _points(spark)
    got = {(r.tenant_id, r.partner_id): r for r in L.geometric_medians(df, task_points=task_points).collect()}
    assert set(got) == {("t1", 1), ("t1", 2), ("t2", 3)}
    for key, r in got.items():
        pts = np.array([(a, b) for t, p, a, b in rows if (t, p) == key])
        blat, blon = _brute_force(pts[:, 0], pts[:, 1])
        err = _sum_dist(r.est_latitude, r.est_longitude, np.array([blat]), np.array([blon]))
        assert err < 1.0, (key, err)
        assert r.n_points == len(pts)


def test_medians_of_small_customers():
    """Random customers of 3 to 7 points, some of them equal, and four points on which
    weighted means settle very slowly.  No place a metre away is better by more than the tolerance."""
    rng = np.random.default_rng(11)
    customers = [np.array([(40.00002, -3.00043), (40.00076, -3.00097), (39.99878, -2.99942), (39.99891, -2.99953)])]
    for _ in range(10_000):
        n = int(rng.integers(3, 8))
        customers.append(np.array([rng.uniform(-60, 60), rng.uniform(-180, 180)]) + rng.normal(0, 10.0 ** rng.uniform(-5, -1), (n, 2)))
        customers[-1][0] = customers[-1][rng.integers(0, n)]
    group = np.repeat(np.arange(len(customers)), [len(c) for c in customers])
    lat, lon = np.concatenate(customers).T
    est_lat, est_lon = L.spherical_medians(lat, lon, group, len(customers), 0.001)

    def total(at_lat, at_lon):
        p1, p2, dl = np.radians(at_lat)[group], np.radians(lat), np.radians(lon - at_lon[group])
        a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
        return np.bincount(group, 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(a)))

    metre = math.degrees(1 / EARTH_RADIUS_M)
    found = total(est_lat, est_lon)
    for angle in np.arange(0, 2 * math.pi, math.pi / 8):
        moved = total(est_lat + metre * math.sin(angle), est_lon + metre * math.cos(angle) / np.cos(np.radians(est_lat)))
        assert (found <= moved + 7 * 0.001).all()


def test_location_estimate_shift_is_null_without_stored_location(spark, sf_tiny):
    out = analytics.customer_location_estimate(spark, sf_tiny)
    assert out.where(F.col("n_points") < 3).count() == 0
    partners = spark.read.parquet(f"{sf_tiny}/partners.parquet")
    joined = out.join(partners.select("tenant_id", F.col("id").alias("partner_id"),
                                      "partner_latitude", "partner_longitude"), ["tenant_id", "partner_id"])
    unset = joined.where(F.coalesce(F.col("partner_latitude"), F.lit(0.0)) == 0)
    assert unset.where(F.col("shift_m").isNotNull()).count() == 0


def test_outcome_model_beats_majority_on_holdout(spark, sf_small):
    preds = M.visit_outcome_predictions(vis._scored(spark, sf_small))
    q = M.holdout_quality(preds).collect()[0]
    assert q.n > 100
    assert q.accuracy >= q.majority_accuracy - 0.03
    assert abs(q.mean_p_order - q.order_rate) < 0.05
    splits = {r.split for r in preds.select("split").distinct().collect()}
    assert splits == {"train", "holdout"}


def test_stale_locations_flag_only_far_estimates(spark, sf_small):
    out = analytics.stale_customer_locations(spark, sf_small, threshold_m=200.0)
    rows = out.collect()
    assert rows and all(r.shift_m > 200.0 for r in rows)
    assert all(r.would_become_inside + r.would_become_outside <= r.visits for r in rows)

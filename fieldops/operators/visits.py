"""Sales visits: current version, geofence verdict, defaults and reports.

A visit arrives once per saved version (draft, open, done), and devices
re-sync exact copies, so every job starts from the *current* visits: per
``(tenant_id, id)`` the row with the latest ``write_date``.  The on-site
verdict is never trusted from input; it is always recomputed from the check-in
point and the customer's stored location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.geo import DEFAULT_GEOFENCE_RADIUS_M, fix_distance_m, has_fix, haversine_m
from fieldops.functions.instants import instant
from fieldops.functions.ranking import last_before
from fieldops.functions.text import plain_decimal

# Allowed values of the visit form's selection fields.
PURPOSES = ("sales", "collection", "survey", "delivery", "other")
OUTCOMES = ("order_placed", "no_order", "follow_up", "no_contact")
STATES = ("draft", "open", "done")

# Form defaults for a new visit.
DEFAULT_PURPOSE = "sales"
DEFAULT_STATE = "draft"

# Prefix of the map links shown for check-in and check-out points.
MAP_URL_PREFIX = "http://maps.google.com/maps?q="

GRAINS = ("day", "week", "month", "year")


def current_visits(visits: DataFrame) -> DataFrame:
    """Latest version of each visit; exact re-synced copies collapse to one.

    A ``row_number() = 1`` filter lets Spark run a partial per-partition limit
    before the shuffle on (tenant_id, id), so only one row per visit and
    partition crosses the network; the ids are unique per visit, so the
    shuffle has no hot key.
    """
    w = Window.partitionBy("tenant_id", "id").orderBy(F.col("write_date").desc())
    return (visits.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1).drop("_version"))


def _customer_points(partners: DataFrame) -> DataFrame:
    return partners.select(
        "tenant_id",
        F.col("id").alias("_cust_id"),
        F.col("partner_latitude").alias("_cust_lat"),
        F.col("partner_longitude").alias("_cust_lon"),
        F.col("write_date").alias("_cust_write_date"))


def score_visits(current: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``has_fix``, ``distance_m``, ``radius_m`` and ``within_geofence``.

    ``has_fix`` needs all four coordinates (check-in and customer) present and
    non-zero; the distance is 0.0 without a fix; the verdict is inclusive and
    never NULL.  Customers join on (tenant_id, id); a hot customer is split by
    adaptive skew-join handling rather than by hand.
    """
    joined = current.alias("v").join(
        _customer_points(partners).alias("c"),
        (F.col("v.tenant_id") == F.col("c.tenant_id")) & (F.col("v.partner_id") == F.col("c._cust_id")),
        "left",
    ).select("v.*", "c._cust_lat", "c._cust_lon", "c._cust_write_date")
    lat, lon = F.col("check_in_latitude"), F.col("check_in_longitude")
    clat, clon = F.col("_cust_lat"), F.col("_cust_lon")
    radius = F.coalesce(F.col("geofence_radius_m"), F.lit(DEFAULT_GEOFENCE_RADIUS_M))
    return (joined
            .withColumn("has_fix", has_fix(lat, lon, clat, clon))
            .withColumn("distance_m", fix_distance_m(lat, lon, clat, clon))
            .withColumn("radius_m", radius)
            .withColumn("within_geofence", F.col("has_fix") & (F.col("distance_m") <= F.col("radius_m")))
            .withColumnRenamed("_cust_write_date", "customer_write_date")
            .drop("_cust_lat", "_cust_lon"))


def scored_current_visits(visits: DataFrame, partners: DataFrame) -> DataFrame:
    """Current visits with their geofence verdict."""
    return score_visits(current_visits(visits), partners)


def visit_distance(visits: DataFrame, partners: DataFrame) -> DataFrame:
    """Check-in to customer distance in metres per current visit."""
    return scored_current_visits(visits, partners).select(
        "tenant_id", "id", "partner_id", "has_fix", "distance_m")


def visit_geofence(visits: DataFrame, partners: DataFrame) -> DataFrame:
    """On-site verdict per current visit."""
    return scored_current_visits(visits, partners).select(
        "tenant_id", "id", "has_fix", "distance_m", "radius_m", "within_geofence")


def _sorted_flags(flags: Iterable[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose condition holds (empty when none)."""
    items = sorted(flags)
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in items]),
        lambda x: x.isNotNull())


def conform_visits(visits: DataFrame, as_of: dt.datetime, default_company_id: int) -> DataFrame:
    """Apply the visit form's defaults and list rule violations per current visit.

    Selection values compare exactly: 'Sales' and ' sales' are violations.
    """
    cur = current_visits(visits)
    conformed = (cur
                 .withColumn("purpose", F.coalesce("purpose", F.lit(DEFAULT_PURPOSE)))
                 .withColumn("state", F.coalesce("state", F.lit(DEFAULT_STATE)))
                 .withColumn("geofence_radius_m",
                             F.coalesce("geofence_radius_m", F.lit(DEFAULT_GEOFENCE_RADIUS_M)))
                 .withColumn("check_in", F.coalesce("check_in", instant(as_of)))
                 .withColumn("company_id",
                             F.coalesce("company_id", F.lit(default_company_id).cast("bigint"))))
    violations = _sorted_flags([
        ("missing_partner", F.col("partner_id").isNull()),
        ("invalid_purpose", ~F.col("purpose").isin(*PURPOSES)),
        ("invalid_outcome", F.col("outcome").isNotNull() & ~F.col("outcome").isin(*OUTCOMES)),
        ("invalid_state", ~F.col("state").isin(*STATES)),
    ])
    return conformed.withColumn("violations", violations)


CONFORMED_VISIT_COLUMNS = (
    "tenant_id", "id", "partner_id", "salesperson_employee_id", "company_id", "check_in",
    "purpose", "outcome", "state", "geofence_radius_m", "violations")


def map_link(lat: Column, lon: Column) -> Column:
    """Map link of a point; a missing coordinate is written as 0.0."""
    return F.concat(F.lit(MAP_URL_PREFIX), plain_decimal(F.coalesce(lat, F.lit(0.0))), F.lit(","),
                    plain_decimal(F.coalesce(lon, F.lit(0.0))))


def location_links(visits: DataFrame) -> DataFrame:
    """Map links for check-in and check-out points; a missing coordinate is 0.0."""
    return current_visits(visits).select(
        "tenant_id", "id",
        map_link(F.col("check_in_latitude"), F.col("check_in_longitude")).alias("check_in_map"),
        map_link(F.col("check_out_latitude"), F.col("check_out_longitude")).alias("check_out_map"))


def search_visits(scored: DataFrame, partner_ids=None, rep_ids=None, user_ids=None,
                  purposes=None, outcomes=None, states=None, verdict: str | None = None) -> DataFrame:
    """Filter scored current visits.  Values within one list OR together, lists
    AND together; an absent or empty list filters nothing; NULL matches no
    list.  ``verdict`` 'outside' includes visits with no fix."""
    cond = F.lit(True)
    for column, values in (("partner_id", partner_ids), ("salesperson_employee_id", rep_ids),
                           ("user_id", user_ids), ("purpose", purposes), ("outcome", outcomes),
                           ("state", states)):
        if values:
            cond = cond & F.coalesce(F.col(column).isin(*values), F.lit(False))
    if verdict == "within":
        cond = cond & F.col("within_geofence")
    elif verdict == "outside":
        cond = cond & ~F.col("within_geofence")
    elif verdict is not None:
        raise ValueError(f"verdict must be 'within', 'outside' or None, not {verdict!r}")
    return scored.where(cond)


def period_start(period: str, as_of: dt.datetime, tz: str) -> Column:
    """UTC instant of midnight of as_of's day ('today') or month ('this_month') in tz."""
    unit = {"today": "DAY", "this_month": "MONTH"}.get(period)
    if unit is None:
        raise ValueError(f"period must be 'today' or 'this_month', not {period!r}")
    local = F.from_utc_timestamp(instant(as_of), tz)
    return F.to_utc_timestamp(F.date_trunc(unit, local), tz)


def visits_in_period(visits: DataFrame, period: str, as_of: dt.datetime, tz: str) -> DataFrame:
    """Current visits checked in at or after the period's start (no upper bound)."""
    return visits.where(F.col("check_in") >= period_start(period, as_of, tz))


def recent_visits(visits: DataFrame, n: int) -> DataFrame:
    """The ``n`` most recent current visits per tenant, NULL check-in first.

    The rank filter becomes a partial top-n before the shuffle, so a tenant
    holding most rows still sends only ``n`` rows per input partition.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("tenant_id").orderBy(F.col("check_in").desc_nulls_first(),
                                                 F.col("id").desc())
    return (current_visits(visits).select("tenant_id", "id", "check_in")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("tenant_id", "rank", "id", "check_in"))


def visit_counts(employees: DataFrame, visits: DataFrame) -> DataFrame:
    """Current visits per employee, any state; 0 when none.

    Visits are counted per (tenant, rep) first (partial aggregation before the
    shuffle), then joined to employees, so the join sees one row per rep.
    """
    counts = (current_visits(visits).where(F.col("salesperson_employee_id").isNotNull())
              .groupBy("tenant_id", F.col("salesperson_employee_id").alias("employee_id"))
              .agg(F.count("*").alias("visit_count")))
    return (employees.select("tenant_id", F.col("id").alias("employee_id"))
            .join(counts, ["tenant_id", "employee_id"], "left")
            .select("tenant_id", "employee_id",
                    F.coalesce("visit_count", F.lit(0)).cast("bigint").alias("visit_count")))


def period_start_date(ts: Column, grain: str) -> Column:
    """First day (UTC) of the day/week (Monday)/month/year holding ``ts``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return F.to_date(F.date_trunc(grain.upper(), ts))


def visit_breakdown(scored: DataFrame, grain: str = "month") -> DataFrame:
    """Visit counts by rep, customer, purpose, verdict and check-in period."""
    keys = ["tenant_id", "salesperson_employee_id", "partner_id", "purpose", "within_geofence"]
    return (scored.withColumn("period_start", period_start_date(F.col("check_in"), grain))
            .groupBy(*keys, "period_start").agg(F.count("*").alias("visit_count")))


def compliance_pivot(scored: DataFrame) -> DataFrame:
    """Rep by verdict counts with a total row per tenant.

    One ``rollup`` (an Expand feeding a single partial+final aggregate) gives
    the rep rows and the tenant totals in one shuffle; ``grouping()`` tells the
    total row apart from the group of visits without a rep.
    """
    inside = F.count_if(F.col("within_geofence"))
    outside = F.count_if(~F.col("within_geofence"))
    agg = (scored.rollup("tenant_id", "salesperson_employee_id")
           .agg(inside.alias("inside"), outside.alias("outside"),
                F.grouping("tenant_id").alias("_g_tenant"),
                F.grouping("salesperson_employee_id").alias("_g_rep")))
    return (agg.where(F.col("_g_tenant") == 0)
            .select("tenant_id", "salesperson_employee_id",
                    (F.col("_g_rep") == 1).alias("is_total"),
                    "inside", "outside",
                    (F.col("inside") + F.col("outside")).alias("total")))


def compliance_series(scored: DataFrame) -> DataFrame:
    """Visit counts per (tenant, rep, verdict) in long form."""
    return (scored.groupBy("tenant_id", "salesperson_employee_id", "within_geofence")
            .agg(F.count("*").alias("visit_count")))


def visit_compliance_report(scored: DataFrame, period: str, as_of: dt.datetime, tz: str) -> DataFrame:
    """compliance_pivot over the visits of a period."""
    return compliance_pivot(visits_in_period(scored, period, as_of, tz))


def rescore_changed(visits: DataFrame, partners: DataFrame, since: dt.datetime) -> DataFrame:
    """Current visits that need a new verdict since ``since``: the visit was
    written later, or its customer was (a moved customer rewrites past
    verdicts)."""
    since_lit = instant(since)
    scored = scored_current_visits(visits, partners)
    return (scored.where((F.col("write_date") > since_lit)
                         | (F.col("customer_write_date") > since_lit))
            .select("tenant_id", "id", "distance_m", "within_geofence"))


def customer_coverage(partners: DataFrame, scored: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: visits, visits on site, last check-in and days since."""
    per_customer = (scored.where(F.col("partner_id").isNotNull())
                    .groupBy("tenant_id", F.col("partner_id"))
                    .agg(F.count("*").alias("visit_count"),
                         F.count_if(F.col("within_geofence")).alias("inside_count"),
                         F.max("check_in").alias("last_check_in")))
    return (partners.select("tenant_id", F.col("id").alias("partner_id"))
            .join(per_customer, ["tenant_id", "partner_id"], "left")
            .select("tenant_id", "partner_id",
                    F.coalesce("visit_count", F.lit(0)).cast("bigint").alias("visit_count"),
                    F.coalesce("inside_count", F.lit(0)).cast("bigint").alias("inside_count"),
                    "last_check_in",
                    F.datediff(F.lit(as_of).cast("date"), F.to_date("last_check_in"))
                    .cast("int").alias("days_since_last_visit")))


def approx_distinct_customers_per_rep(current: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per rep and month.

    The sketch merges partially on each partition, so the shuffle carries one
    small sketch per group and partition whatever the group size.
    """
    return (current.where(F.col("salesperson_employee_id").isNotNull()
                          & F.col("partner_id").isNotNull() & F.col("check_in").isNotNull())
            .groupBy("tenant_id", "salesperson_employee_id",
                     F.to_date(F.date_trunc("MONTH", "check_in")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("partner_id", lg_buckets)).alias("customers")))


def visit_distance_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of check-in distance per rep.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    rep with a third of all visits is summarised partition by partition.
    """
    q = F.percentile_approx("distance_m", [0.5, 0.9], accuracy)
    return (scored.where(F.col("has_fix") & F.col("salesperson_employee_id").isNotNull())
            .groupBy("tenant_id", "salesperson_employee_id")
            .agg(F.count("*").alias("n_fix"), q.alias("_q"))
            .select("tenant_id", "salesperson_employee_id", "n_fix",
                    F.col("_q")[0].alias("p50_m"), F.col("_q")[1].alias("p90_m")))


def rep_daily_travel(current: DataFrame) -> DataFrame:
    """Per rep and UTC day: visits, visits with a fix, and the straight-line
    metres between consecutive check-ins with a fix, in check-in order.

    The window runs per (tenant, rep, day), so even the busiest rep is spread
    over one key per working day.
    """
    lat, lon = F.col("check_in_latitude"), F.col("check_in_longitude")
    v = (current.where(F.col("salesperson_employee_id").isNotNull() & F.col("check_in").isNotNull())
         .select("tenant_id", "salesperson_employee_id", "id", "check_in",
                 F.to_date("check_in").alias("day"), lat.alias("_lat"), lon.alias("_lon"),
                 has_fix(lat, lon).alias("_fix")))
    fixed = v.where("_fix")
    w = Window.partitionBy("tenant_id", "salesperson_employee_id", "day").orderBy("check_in", "id")
    legs = (fixed.withColumn("_plat", F.lag("_lat").over(w)).withColumn("_plon", F.lag("_lon").over(w))
            .withColumn("_leg", F.when(F.col("_plat").isNotNull(),
                                       haversine_m(F.col("_plat"), F.col("_plon"), F.col("_lat"), F.col("_lon")))))
    travel = (legs.groupBy("tenant_id", "salesperson_employee_id", "day")
              .agg(F.count("*").alias("visits_with_fix"), F.sum("_leg").alias("_m")))
    counts = v.groupBy("tenant_id", "salesperson_employee_id", "day").agg(F.count("*").alias("visits"))
    return (counts.join(travel, ["tenant_id", "salesperson_employee_id", "day"], "left")
            .select("tenant_id", "salesperson_employee_id", "day", "visits",
                    F.coalesce("visits_with_fix", F.lit(0)).alias("visits_with_fix"),
                    F.coalesce("_m", F.lit(0.0)).alias("travel_m")))


def impossible_travel(current: DataFrame, max_kmh: float = 150.0) -> DataFrame:
    """Check-ins that the rep could only have reached from the previous one at
    more than ``max_kmh``: a sign of faked locations or times.

    Only check-ins with a fix count.  Two at the same moment in different
    places have no speed and are always reported.
    """
    rep = ["tenant_id", "salesperson_employee_id"]
    lat, lon = F.col("check_in_latitude"), F.col("check_in_longitude")
    located = (current.where(F.col("salesperson_employee_id").isNotNull() & F.col("check_in").isNotNull()
                             & has_fix(lat, lon))
               .select(*rep, F.col("id").alias("visit_id"), "check_in", lat.alias("_lat"), lon.alias("_lon")))
    legs = last_before(located, rep, F.to_date("check_in"), ["check_in", "visit_id"],
                       F.struct("visit_id", "check_in", "_lat", "_lon"), "_from").where("_from is not null")
    metres = haversine_m(F.col("_from._lat"), F.col("_from._lon"), F.col("_lat"), F.col("_lon"))
    seconds = (F.unix_micros("check_in") - F.unix_micros("_from.check_in")) / 1e6
    return (legs.withColumn("metres", metres).withColumn("seconds", seconds)
            .withColumn("speed_kmh", F.when(F.col("seconds") > 0, 3.6 * F.col("metres") / F.nullif("seconds", F.lit(0.0))))
            .where((F.col("speed_kmh") > max_kmh) | ((F.col("seconds") == 0) & (F.col("metres") > 0)))
            .select("tenant_id", "visit_id", F.col("_from.visit_id").alias("previous_visit_id"),
                    "salesperson_employee_id", "metres", "seconds", "speed_kmh"))


PROOFS = ("signature", "photo")


def reused_visit_proofs(current: DataFrame) -> DataFrame:
    """Visits whose signature or photo was handed in before for another customer.

    Of each proof only the first visit, and the first to any other customer than
    that one, can be what a later visit copied.  Both are partial aggregates over
    digests of the bytes, so a proof used very often is reduced before the shuffle.
    """
    used = (current.where("partner_id is not null and check_in is not null")
            .select("tenant_id", F.col("id").alias("visit_id"), "partner_id", "salesperson_employee_id", "check_in",
                    F.explode(F.array(*[F.struct(F.lit(p).alias("kind"), F.when(F.length(p) > 0, F.sha2(p, 256)).alias("digest"))
                                        for p in PROOFS])).alias("proof"))
            .select("*", "proof.*").drop("proof").where("digest is not null"))
    proof = ["tenant_id", "kind", "digest"]
    visit = F.struct("check_in", "visit_id", "partner_id", F.col("salesperson_employee_id").alias("rep_id"))
    first = used.groupBy(*proof).agg(F.min(visit).alias("_first"), F.min("partner_id").alias("_low"), F.max("partner_id").alias("_high"))
    shared = first.where("_low <> _high").select(*proof, "_first")
    marked = used.join(shared, proof)
    second = (marked.where("partner_id <> _first.partner_id").groupBy(*proof).agg(F.min(visit).alias("_second")))
    source = F.when(F.col("partner_id") != F.col("_first.partner_id"), F.col("_first")).otherwise(F.col("_second"))
    return (marked.join(second, proof).withColumn("_source", source)
            .where(F.struct("_source.check_in", "_source.visit_id") < F.struct("check_in", "visit_id"))
            .select("tenant_id", "visit_id", "kind", "partner_id", "salesperson_employee_id",
                    F.col("_source.visit_id").alias("first_visit_id"), F.col("_source.rep_id").alias("first_rep_id")))

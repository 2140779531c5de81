"""Attendance: work sites, punch pairing into shifts, site compliance.

An employee's punches alternate check-in and check-out; a punch of a
'Company Site' employee must lie within one of the employee's assigned sites.
Punches arrive late and repeated (double taps), so every job first keeps one
row per ``punch_id`` and orders by the punch time, never by arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.geo import circle_cubes, circle_level, cube_at, has_fix, haversine_m, is_set

# The employee type bound to its assigned sites.
SITE_BOUND_TYPE = "Company Site"

SHIFT_COLUMNS = ("tenant_id", "employee_id", "in_punch_id", "check_in", "check_out",
                 "check_in_latitude", "check_in_longitude", "check_out_latitude",
                 "check_out_longitude")


def conform_sites(sites: DataFrame) -> DataFrame:
    """Sites with a sorted ``violations`` array (name, latitude, longitude and
    radius are required; radius 0 is allowed; names are not trimmed)."""
    flags = [
        ("missing_latitude", F.col("latitude").isNull()),
        ("missing_longitude", F.col("longitude").isNull()),
        ("missing_name", F.col("name").isNull() | (F.col("name") == "")),
        ("missing_radius", F.col("radius").isNull()),
    ]
    violations = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(flags)]),
                          lambda x: x.isNotNull())
    return sites.select("tenant_id", "id", "name", "latitude", "longitude", "radius",
                        "company_id", violations.alias("violations"))


def assigned_sites(employees: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per distinct (employee, assigned site) that exists in the tenant."""
    pairs = (employees.select("tenant_id", F.col("id").alias("employee_id"),
                              F.explode(F.array_distinct("site_ids")).alias("site_id"))
             .where(F.col("site_id").isNotNull()))
    site_rows = sites.select("tenant_id", F.col("id").alias("site_id"),
                             F.col("name").alias("site_name"), "company_id")
    return pairs.join(site_rows, ["tenant_id", "site_id"], "inner").select(
        "tenant_id", "employee_id", "site_id", "site_name", "company_id")


def distinct_punches(punches: DataFrame) -> DataFrame:
    """One row per punch id (repeats are exact copies)."""
    return punches.dropDuplicates(["punch_id"])


def _located(lat: Column, lon: Column) -> tuple[Column, Column]:
    both = lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat), F.when(both, lon)


def pair_punches_with_ids(punches: DataFrame) -> DataFrame:
    """``pair_punches`` plus ``out_punch_id``, the punch closing each shift.

    One window per employee numbers the punches and looks one ahead.  A person
    punches a few times a day, so no employee's punches outgrow a task.
    """
    lat, lon = _located(F.col("latitude"), F.col("longitude"))
    order = Window.partitionBy("tenant_id", "employee_id").orderBy("_in.ts", "_in.punch_id")
    here = F.struct("punch_id", "ts", lat.alias("lat"), lon.alias("lon"))
    paired = (distinct_punches(punches).withColumn("_in", here)
              .select("tenant_id", "employee_id", "_in", F.lead("_in").over(order).alias("_out"),
                      F.row_number().over(order).alias("_n")))
    return paired.where(F.col("_n") % 2 == 1).select(
        "tenant_id", "employee_id", F.col("_in.punch_id").alias("in_punch_id"),
        F.col("_in.ts").alias("check_in"), F.col("_out.ts").alias("check_out"),
        F.col("_in.lat").alias("check_in_latitude"), F.col("_in.lon").alias("check_in_longitude"),
        F.col("_out.lat").alias("check_out_latitude"), F.col("_out.lon").alias("check_out_longitude"),
        F.col("_out.punch_id").alias("out_punch_id"))


def pair_punches(punches: DataFrame) -> DataFrame:
    """Pair each employee's punches, ordered by (ts, punch_id), into shifts.

    The 1st, 3rd, ... punch opens a shift and the next one closes it; a last
    odd punch leaves the shift open.  A side's coordinates are NULL unless both
    are present; 0.0 stays 0.0.
    """
    return pair_punches_with_ids(punches).drop("out_punch_id")


def site_bound_employees(employees: DataFrame, sites: DataFrame) -> DataFrame:
    """'Company Site' employees with the array of their assigned, usable sites.

    One row per employee; the array holds each assigned site's position and
    radius (sites without a radius can contain nothing and are left out).  It
    is as long as the employee's assignment list, so punches can be checked
    against it row by row with no shuffle of the punches beyond one join.
    """
    bound = employees.where(F.col("traceable_type") == SITE_BOUND_TYPE)
    site_rows = (assigned_sites(bound, sites).select("tenant_id", "employee_id", "site_id")
                 .join(sites.where(F.col("radius").isNotNull())
                       .select("tenant_id", F.col("id").alias("site_id"), "latitude", "longitude",
                               "radius"), ["tenant_id", "site_id"])
                 .groupBy("tenant_id", "employee_id")
                 .agg(F.collect_list(F.struct("site_id", "latitude", "longitude", "radius"))
                      .alias("_sites")))
    return (bound.select("tenant_id", F.col("id").alias("employee_id"))
            .join(site_rows, ["tenant_id", "employee_id"], "left")
            .select("tenant_id", "employee_id",
                    F.coalesce("_sites", F.array().cast(
                        "array<struct<site_id:bigint,latitude:double,longitude:double,radius:double>>"))
                    .alias("sites")))


def check_punches(punches: DataFrame, bound: DataFrame) -> DataFrame:
    """Compliance of each punch against its employee's site array.

    Punches of employees not in ``bound`` are exempt and dropped.  The nearest
    containing site (ties to the smaller id) is an ``array_min`` over the
    containing sites, evaluated per row inside whole-stage code generation.
    """
    lat, lon = F.col("latitude"), F.col("longitude")

    def score(s):
        fix = has_fix(lat, lon, s["latitude"], s["longitude"])
        d = haversine_m(lat, lon, s["latitude"], s["longitude"])
        return F.struct(F.when(fix & (d <= s["radius"]), d).alias("d"), s["site_id"].alias("s"))

    scored = F.filter(F.transform("sites", score), lambda x: x["d"].isNotNull())
    best = F.array_min(scored)
    return (punches.join(bound, ["tenant_id", "employee_id"], "inner")
            .withColumn("_best", best)
            .select("tenant_id", "punch_id", "employee_id",
                    F.col("_best").isNotNull().alias("compliant"),
                    F.col("_best.s").alias("site_id"), F.col("_best.d").alias("distance_m")))


def site_compliance(punches: DataFrame, employees: DataFrame, sites: DataFrame) -> DataFrame:
    """Per punch of a 'Company Site' employee: inside some assigned site?

    A site contains the punch when assigned, with position and radius set, all
    four coordinates non-zero, and the distance at most the radius.  The
    nearest containing site wins, ties to the smaller id; with none, the punch
    is non-compliant with NULL site and distance.
    """
    return check_punches(distinct_punches(punches), site_bound_employees(employees, sites))


def shifts_with_compliance(punches: DataFrame, employees: DataFrame, sites: DataFrame) -> DataFrame:
    """Shifts with the site compliance of their opening and closing punch
    (NULL for exempt employees and for shifts still open)."""
    shifts = pair_punches_with_ids(punches)
    comp = site_compliance(punches, employees, sites).select("punch_id", "compliant")
    return (shifts
            .join(comp.withColumnRenamed("punch_id", "in_punch_id")
                  .withColumnRenamed("compliant", "in_compliant"), "in_punch_id", "left")
            .join(comp.withColumnRenamed("punch_id", "out_punch_id")
                  .withColumnRenamed("compliant", "out_compliant"), "out_punch_id", "left")
            .select(*SHIFT_COLUMNS, "in_compliant", "out_compliant"))


def site_compliance_summary(compliance: DataFrame, punches: DataFrame) -> DataFrame:
    """Monthly punches, compliant punches and punches without a fix per employee."""
    p = distinct_punches(punches).select("punch_id", "ts", "latitude", "longitude")
    no_fix = ~(is_set(F.col("latitude")) & is_set(F.col("longitude")))
    return (compliance.join(p, "punch_id")
            .groupBy("tenant_id", "employee_id",
                     F.to_date(F.date_trunc("MONTH", "ts")).alias("month"))
            .agg(F.count("*").alias("punches"),
                 F.count_if(F.col("compliant")).alias("compliant"),
                 F.count_if(F.coalesce(no_fix, F.lit(True))).alias("no_fix"))
            .withColumn("compliant_rate", F.col("compliant") / F.col("punches")))


def visits_within_shifts(current: DataFrame, shifts: DataFrame) -> DataFrame:
    """Match each current visit to the rep's shift it was checked in during.

    Closed shifts are spread over the UTC days they cover and equi-joined to
    visits on (tenant, rep, day) with the time test as a join condition, so a
    rep with a great many visits is spread over hundreds of join keys instead
    of one, and each visit meets only the one or two shifts of its day.  An
    employee has at most one open shift (a last odd punch); visits after its
    start are matched to it with a second join.  A rep's shifts never overlap,
    so at most one shift matches and no visit is duplicated.
    """
    v = (current.where(F.col("check_in").isNotNull() & F.col("salesperson_employee_id").isNotNull())
         .select("tenant_id", F.col("salesperson_employee_id").alias("employee_id"),
                 F.col("id").alias("visit_id"), F.col("check_in").alias("_t"),
                 F.to_date("check_in").alias("_day")))
    closed = (shifts.where(F.col("check_out").isNotNull())
              .select("tenant_id", "employee_id", F.col("in_punch_id").alias("_closed_id"),
                      F.col("check_in").alias("_s_in"), F.col("check_out").alias("_s_out"),
                      F.explode(F.sequence(F.to_date("check_in"), F.to_date("check_out"))).alias("_day")))
    open_ = shifts.where(F.col("check_out").isNull()).select(
        "tenant_id", "employee_id", F.col("in_punch_id").alias("_open_id"),
        F.col("check_in").alias("_o_in"))
    on_closed = ((v["tenant_id"] == closed["tenant_id"]) & (v["employee_id"] == closed["employee_id"])
                 & (v["_day"] == closed["_day"]) & (closed["_s_in"] <= v["_t"])
                 & (v["_t"] < closed["_s_out"]))
    step = v.join(closed, on_closed, "left").select(v["tenant_id"], v["employee_id"], "visit_id", "_t",
                                                    "_closed_id")
    on_open = ((step["tenant_id"] == open_["tenant_id"]) & (step["employee_id"] == open_["employee_id"])
               & (open_["_o_in"] <= step["_t"]))
    return step.join(open_, on_open, "left").select(
        step["tenant_id"], "visit_id", step["employee_id"].alias("salesperson_employee_id"),
        F.coalesce("_closed_id", "_open_id").alias("in_punch_id"))


def nearest_site(points: DataFrame, sites: DataFrame, lat: str, lon: str, key: str) -> DataFrame:
    """Add the nearest tenant site whose radius contains each point (ties to
    the smaller id): ``site_id``, ``site_name``, ``site_distance_m``.

    Sites are filed under the few cubes of a grid that their circle meets, in a
    grid as coarse as the circle is wide.  A point looks into its own cube of
    each grid in use, so it is compared with the sites around it only, however
    many its tenant has.  ``key`` is a column that is unique among the points.
    """
    s_lat, s_lon, radius = F.col("latitude"), F.col("longitude"), F.col("radius")
    filed = (sites.where(has_fix(s_lat, s_lon) & (radius >= 0))
             .select("tenant_id", F.col("id").alias("_site"), F.col("name").alias("_name"), s_lat.alias("_s_lat"),
                     s_lon.alias("_s_lon"), radius.alias("_radius"), circle_level(radius).alias("_level"),
                     F.explode(circle_cubes(s_lat, s_lon, radius)).alias("_cube")))
    p_lat, p_lon = F.col(lat), F.col(lon)
    levels = filed.select(F.array_sort(F.collect_set("_level"))).scalar()
    placed = (points.where(has_fix(p_lat, p_lon))
              .select("tenant_id", key, p_lat.alias("_lat"), p_lon.alias("_lon"), levels.alias("_levels"))
              .withColumn("_level", F.explode("_levels")).drop("_levels")
              .withColumn("_cube", cube_at(F.col("_lat"), F.col("_lon"), F.col("_level"))))
    distance = haversine_m(F.col("_lat"), F.col("_lon"), F.col("_s_lat"), F.col("_s_lon"))
    best = (placed.join(filed, ["tenant_id", "_level", "_cube"])
            .withColumn("_d", distance).where(F.col("_d") <= F.col("_radius"))
            .groupBy(key).agg(F.min(F.struct("_d", "_site", "_name")).alias("_best")))
    return (points.join(best, key, "left")
            .withColumn("site_id", F.col("_best._site")).withColumn("site_name", F.col("_best._name"))
            .withColumn("site_distance_m", F.col("_best._d")).drop("_best"))


def shift_visit_trail(shifts: DataFrame, sites: DataFrame, stops: DataFrame) -> DataFrame:
    """Each shift with the site holding its check-in point and its stops.

    ``stop_ids`` lists the stops the employee recorded during the shift, by
    time, then id; it is empty when there are none.  Repeated rows of a stop
    count once; stops without a time or employee, or outside every shift, are
    left out.
    """
    located = nearest_site(shifts, sites, "check_in_latitude", "check_in_longitude", "in_punch_id")
    once = stops.dropDuplicates(["tenant_id", "id"]).select(
        "tenant_id", "id", F.col("employee_id").alias("salesperson_employee_id"), F.col("date").alias("check_in"))
    held = (visits_within_shifts(once, shifts).where(F.col("in_punch_id").isNotNull())
            .join(once.select("tenant_id", F.col("id").alias("visit_id"), "check_in"), ["tenant_id", "visit_id"])
            .groupBy("in_punch_id")
            .agg(F.array_sort(F.collect_list(F.struct("check_in", "visit_id"))).alias("_stops")))
    return located.join(held, "in_punch_id", "left").select(
        "tenant_id", "employee_id", "in_punch_id", "check_in", "check_out", "site_id",
        F.coalesce("_stops.visit_id", F.array().cast("array<bigint>")).alias("stop_ids"))


def daily_worked_hours(shifts: DataFrame) -> DataFrame:
    """Timesheet: hours worked, shifts begun and shifts never closed per employee and UTC day.

    A shift over midnight is divided between its days.  Times are summed in
    whole microseconds, so the days of a shift add up to exactly its length.
    """
    begun, day = F.to_date("check_in"), F.col("day")
    last = F.greatest(begun, F.to_date(F.col("check_out") - F.expr("INTERVAL 1 MICROSECOND")))
    per_day = shifts.select("tenant_id", "employee_id", "check_in", "check_out",
                            F.explode(F.sequence(begun, F.coalesce(last, begun))).alias("day"))
    ends = F.least(F.col("check_out"), F.date_add(day, 1).cast("timestamp"))
    starts = F.greatest(F.col("check_in"), day.cast("timestamp"))
    worked = F.when(F.col("check_out").isNotNull(), F.unix_micros(ends) - F.unix_micros(starts)).otherwise(0)
    return (per_day.groupBy("tenant_id", "employee_id", "day")
            .agg((F.sum(worked) / 3.6e9).alias("worked_hours"),
                 F.count_if(begun == day).alias("shifts"),
                 F.count_if((begun == day) & F.col("check_out").isNull()).alias("open_shifts")))


def punch_site_discovery(punches: DataFrame, sites: DataFrame, cell_deg: float = 0.001,
                         min_punches: int = 5, min_employees: int = 2) -> DataFrame:
    """Grid cells where employees often punch outside every site of the tenant.

    Punches with a fix that no site contains are snapped to a grid of
    ``cell_deg`` degrees (about 110 m of latitude) and counted per cell; cells
    with enough punches from enough employees are candidate new sites, with
    their mean position and spread.
    """
    p = (distinct_punches(punches)
         .where(is_set(F.col("latitude")) & is_set(F.col("longitude")))
         .select("tenant_id", "punch_id", "employee_id", "ts", "latitude", "longitude"))
    located = nearest_site(p, sites, "latitude", "longitude", "punch_id")
    off_site = located.where(F.col("site_id").isNull())
    cells = (off_site
             .withColumn("cell_lat", F.floor(F.col("latitude") / cell_deg))
             .withColumn("cell_lon", F.floor(F.col("longitude") / cell_deg))
             .groupBy("tenant_id", "cell_lat", "cell_lon")
             .agg(F.count("*").alias("punches"),
                  F.count_distinct("employee_id").alias("employees"),
                  F.avg("latitude").alias("center_latitude"),
                  F.avg("longitude").alias("center_longitude"),
                  F.stddev_pop("latitude").alias("_sd_lat"),
                  F.stddev_pop("longitude").alias("_sd_lon"),
                  F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
    return (cells.where((F.col("punches") >= min_punches) & (F.col("employees") >= min_employees))
            .select("tenant_id",
                    (F.col("cell_lat") * cell_deg).alias("cell_south"),
                    (F.col("cell_lon") * cell_deg).alias("cell_west"),
                    "center_latitude", "center_longitude",
                    (F.greatest("_sd_lat", "_sd_lon") * 111_320.0).alias("spread_m"),
                    "punches", "employees", "first_seen", "last_seen"))


def site_utilisation(punches: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and UTC month: punches made inside it, distinct employees
    punching there, and shifts opened there (each point goes to the nearest
    containing site of its tenant)."""
    p = (distinct_punches(punches)
         .where(is_set(F.col("latitude")) & is_set(F.col("longitude")))
         .select("tenant_id", "employee_id", "punch_id", "ts", "latitude", "longitude"))
    at_site = nearest_site(p, sites, "latitude", "longitude", "punch_id").where(F.col("site_id").isNotNull())
    month = F.to_date(F.date_trunc("MONTH", "ts")).alias("month")
    usage = (at_site.groupBy("tenant_id", "site_id", "site_name", month)
             .agg(F.count("*").alias("punches"), F.count_distinct("employee_id").alias("employees")))
    opened = (nearest_site(pair_punches(punches), sites, "check_in_latitude", "check_in_longitude", "in_punch_id")
              .where(F.col("site_id").isNotNull())
              .groupBy("tenant_id", "site_id", F.to_date(F.date_trunc("MONTH", "check_in")).alias("month"))
              .agg(F.count("*").alias("shifts_opened")))
    return (usage.join(opened, ["tenant_id", "site_id", "month"], "left")
            .select("tenant_id", "site_id", "site_name", "month", "punches", "employees",
                    F.coalesce("shifts_opened", F.lit(0)).alias("shifts_opened")))

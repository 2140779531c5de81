"""Attendance jobs over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.operators import attendance as A
from fieldops.operators import visits as V
from fieldops.sources.tables import Tables


def conform_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work sites with their missing-field violations."""
    return A.conform_sites(Tables(spark, base_dir).sites)


def assigned_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's assigned sites that exist in the tenant, with the site's company."""
    t = Tables(spark, base_dir)
    return A.assigned_sites(t.employees, t.sites)


def pair_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifts paired from each employee's punches in time order."""
    return A.pair_punches(Tables(spark, base_dir).punches)


def site_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per punch of a site-bound employee: inside an assigned site, which and how far."""
    t = Tables(spark, base_dir)
    return A.site_compliance(t.punches, t.employees, t.sites)


def site_compliance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly punches, compliant punches and punches without a fix per employee."""
    t = Tables(spark, base_dir)
    return A.site_compliance_summary(A.site_compliance(t.punches, t.employees, t.sites), t.punches)


def visits_within_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current visit matched to the rep's shift it falls in (or none)."""
    t = Tables(spark, base_dir)
    return A.visits_within_shifts(V.current_visits(t.visits), A.pair_punches(t.punches))


def shift_visit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifts with the site of their check-in and their stops in time order."""
    t = Tables(spark, base_dir)
    return A.shift_visit_trail(A.pair_punches(t.punches), t.sites, t.shift_visits)


def daily_worked_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours worked, shifts begun and shifts never closed per employee and day."""
    return A.daily_worked_hours(A.pair_punches(Tables(spark, base_dir).punches))


def punch_site_discovery(spark: SparkSession, base_dir: str, cell_deg: float = 0.001,
                         min_punches: int = 5, min_employees: int = 2) -> DataFrame:
    """Grid cells where employees often punch outside every site: candidate sites."""
    t = Tables(spark, base_dir)
    return A.punch_site_discovery(t.punches, t.sites, cell_deg, min_punches, min_employees)


def stop_location_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map links for the check-in and check-out points of the stops recorded during shifts, even without a fix."""
    stops = Tables(spark, base_dir).shift_visits.dropDuplicates(["tenant_id", "id"])
    return stops.select(
        "tenant_id", "id",
        V.map_link(F.col("check_in_latitude"), F.col("check_in_longitude")).alias("check_in_map"),
        V.map_link(F.col("check_out_latitude"), F.col("check_out_longitude")).alias("check_out_map"))


def shift_location_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map links for each shift's check-in and check-out points, even without a fix."""
    shifts = A.pair_punches(Tables(spark, base_dir).punches)
    return shifts.select(
        "tenant_id", "employee_id", "in_punch_id",
        V.map_link(F.col("check_in_latitude"), F.col("check_in_longitude")).alias("check_in_map"),
        V.map_link(F.col("check_out_latitude"), F.col("check_out_longitude")).alias("check_out_map"))


def site_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and month: punches inside, distinct employees and shifts opened there."""
    t = Tables(spark, base_dir)
    return A.site_utilisation(t.punches, t.sites)

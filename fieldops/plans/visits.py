"""Visit jobs over a folder of extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldops.operators import attendance as att
from fieldops.operators import visits as V
from fieldops.operators.quality import violation_counts
from fieldops.plans import defaults as D
from fieldops.sources.tables import Tables


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.scored_current_visits(t.visits, t.partners)


def visit_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metres from each current visit's check-in to its customer (0.0 without a fix)."""
    t = Tables(spark, base_dir)
    return V.visit_distance(t.visits, t.partners)


def visit_geofence(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-site verdict per current visit: a fix within the visit's radius of the customer."""
    t = Tables(spark, base_dir)
    return V.visit_geofence(t.visits, t.partners)


def conform_visits(spark: SparkSession, base_dir: str, as_of: dt.datetime = D.AS_OF,
                   default_company_id: int = D.DEFAULT_COMPANY_ID) -> DataFrame:
    """Current visits with the form's defaults applied and their sorted rule violations."""
    t = Tables(spark, base_dir)
    return V.conform_visits(t.visits, as_of, default_company_id).select(*V.CONFORMED_VISIT_COLUMNS)


def compliance_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits inside and outside the geofence per rep, with a total row per tenant."""
    return V.compliance_pivot(_scored(spark, base_dir))


def compliance_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit counts per (tenant, rep, verdict) in long form, as a bar chart uses them."""
    return V.compliance_series(_scored(spark, base_dir))


def visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current visits per employee in any state; zero when none."""
    t = Tables(spark, base_dir)
    return V.visit_counts(t.employees, t.visits)


def visit_breakdown(spark: SparkSession, base_dir: str, grain: str = "month") -> DataFrame:
    """Visit counts by rep, customer, purpose, verdict and check-in period (``grain``)."""
    return V.visit_breakdown(_scored(spark, base_dir), grain)


def recent_visits(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent current visits per tenant, NULL check-in first."""
    return V.recent_visits(Tables(spark, base_dir).visits, n)


def visits_in_period(spark: SparkSession, base_dir: str, period: str = "this_month",
                     as_of: dt.datetime = D.AS_OF, tz: str = D.REPORT_TZ) -> DataFrame:
    """Current visits checked in since midnight today or the 1st of the month in ``tz``."""
    cur = V.current_visits(Tables(spark, base_dir).visits)
    return V.visits_in_period(cur, period, as_of, tz).select("tenant_id", "id", "check_in")


def search_visits(spark: SparkSession, base_dir: str, partner_ids=None, rep_ids=(1, 2, 3),
                  user_ids=None, purposes=("sales", "collection"), outcomes=None,
                  states=("open", "done"), verdict: str | None = "outside") -> DataFrame:
    """Current visits matching every given filter list and the verdict."""
    return V.search_visits(_scored(spark, base_dir), partner_ids, rep_ids, user_ids, purposes,
                           outcomes, states, verdict).select("tenant_id", "id")


def location_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map links for each current visit's check-in and check-out points."""
    return V.location_links(Tables(spark, base_dir).visits)


def refresh_geofence(spark: SparkSession, base_dir: str,
                     since: dt.datetime = D.REFRESH_SINCE) -> DataFrame:
    """Visits to rescore since ``since``: rewritten visits and visits of moved customers."""
    t = Tables(spark, base_dir)
    return V.rescore_changed(t.visits, t.partners, since)


def visit_compliance_report(spark: SparkSession, base_dir: str, period: str = "this_month",
                            as_of: dt.datetime = D.AS_OF, tz: str = D.REPORT_TZ) -> DataFrame:
    """The compliance pivot over the visits of a period."""
    return V.visit_compliance_report(_scored(spark, base_dir), period, as_of, tz)


def customer_coverage(spark: SparkSession, base_dir: str,
                      as_of: dt.date = D.AS_OF_DATE) -> DataFrame:
    """Per customer: visits, visits on site, last check-in and days since it."""
    t = Tables(spark, base_dir)
    return V.customer_coverage(t.partners, V.scored_current_visits(t.visits, t.partners), as_of)


def approx_distinct_customers_per_rep(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers visited per rep and month."""
    return V.approx_distinct_customers_per_rep(V.current_visits(Tables(spark, base_dir).visits))


def visit_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of check-in distance per rep."""
    return V.visit_distance_quantiles(_scored(spark, base_dir))


def data_quality_report(spark: SparkSession, base_dir: str, as_of: dt.datetime = D.AS_OF,
                        default_company_id: int = D.DEFAULT_COMPANY_ID) -> DataFrame:
    """Rule violations of visits and sites counted per tenant and rule."""
    t = Tables(spark, base_dir)
    return violation_counts({
        "visits": V.conform_visits(t.visits, as_of, default_company_id),
        "sites": att.conform_sites(t.sites),
    })


def impossible_travel(spark: SparkSession, base_dir: str, max_kmh: float = 150.0) -> DataFrame:
    """Check-ins too far from the rep's previous one for the time between them."""
    return V.impossible_travel(V.current_visits(Tables(spark, base_dir).visits), max_kmh)


def reused_visit_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signatures and photos that were handed in before for another customer."""
    return V.reused_visit_proofs(V.current_visits(Tables(spark, base_dir).visits))

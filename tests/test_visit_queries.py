"""Visit jobs compared with SQL statements of what they return."""

import pytest

from fieldops.plans import analytics
from fieldops.plans import visits as jobs
from fieldops.plans import visits_sql as sql
from tests.compare import assert_matches_sql

CASES = [
    (jobs.visit_distance, sql.VISIT_DISTANCE, ["tenant_id", "id"]),
    (jobs.visit_geofence, sql.VISIT_GEOFENCE, ["tenant_id", "id"]),
    (jobs.conform_visits, sql.CONFORMED_VISITS, ["tenant_id", "id"]),
    (jobs.compliance_pivot, sql.COMPLIANCE_PIVOT, ["tenant_id", "salesperson_employee_id", "is_total"]),
    (jobs.compliance_series, sql.COMPLIANCE_SERIES,
     ["tenant_id", "salesperson_employee_id", "within_geofence"]),
    (jobs.visit_counts, sql.VISIT_COUNTS, ["tenant_id", "employee_id"]),
    (jobs.visit_breakdown, sql.VISIT_BREAKDOWN_BY_MONTH,
     ["tenant_id", "salesperson_employee_id", "partner_id", "purpose", "within_geofence", "period_start"]),
    (jobs.recent_visits, sql.RECENT_VISITS_10, ["tenant_id", "rank"]),
    (jobs.visits_in_period, sql.VISITS_THIS_MONTH, ["tenant_id", "id"]),
    (jobs.search_visits, sql.SEARCH_VISITS_OUTSIDE_SALES_OPEN, ["tenant_id", "id"]),
    (jobs.location_links, sql.LOCATION_LINKS, ["tenant_id", "id"]),
    (jobs.reused_visit_proofs, sql.REUSED_VISIT_PROOFS, ["tenant_id", "visit_id", "kind"]),
    (jobs.refresh_geofence, sql.REFRESHED_GEOFENCE, ["tenant_id", "id"]),
    (jobs.visit_compliance_report, sql.VISIT_COMPLIANCE_THIS_MONTH,
     ["tenant_id", "salesperson_employee_id", "is_total"]),
    (jobs.customer_coverage, sql.CUSTOMER_COVERAGE, ["tenant_id", "partner_id"]),
    (jobs.data_quality_report, sql.DATA_QUALITY_REPORT, ["tenant_id", "source", "rule"]),
    (jobs.impossible_travel, sql.IMPOSSIBLE_TRAVEL, ["tenant_id", "visit_id"]),
    (analytics.rep_daily_travel, sql.REP_DAILY_TRAVEL, ["tenant_id", "salesperson_employee_id", "day"]),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_small, job, statement, key):
    assert_matches_sql(job(spark, sf_small), duck, statement, key)

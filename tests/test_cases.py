"""Small hand-built cases for the rules of each job, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldops.operators import attendance as A
from fieldops.operators import attribution as R
from fieldops.operators import visits as V
from fieldops.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def _df(spark, name, rows):
    cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def _visit(i, lat, lon, radius=None, partner=1, write=T0, **kw):
    return {"id": i, "tenant_id": "t1", "partner_id": partner, "salesperson_employee_id": 5,
            "check_in": T0, "check_in_latitude": lat, "check_in_longitude": lon,
            "geofence_radius_m": radius, "write_date": write, **kw}


def test_geofence_cases(spark):
    partners = _df(spark, "partners", [
        {"id": 1, "tenant_id": "t1", "name": "P", "partner_latitude": 25.1972, "partner_longitude": 55.2742,
         "write_date": T0}])
    visits = _df(spark, "visits", [
        _visit(1, 25.1972, 55.2742), _visit(2, 25.2150, 55.2742),
        _visit(3, 25.1972 + 0.0013, 55.2742), _visit(4, 25.1972 + 0.0014, 55.2742),
        _visit(5, 0.0, 55.2742), _visit(6, None, 55.2742), _visit(7, 25.1972, 55.2742, radius=0.0),
        _visit(8, 25.1972, 55.2742, partner=None), _visit(9, 25.1972, 55.2742, partner=99),
        # Made-up re-synced copy and a newer version of visit 10.
        _visit(10, 0.0, 0.0), _visit(10, 0.0, 0.0), _visit(10, 25.1972, 55.2742, write=T0 + dt.timedelta(1))])
    got = {r.id: r for r in V.visit_geofence(visits, partners).collect()}
    assert len(got) == 10
    assert got[1].distance_m == 0.0 and got[1].within_geofence
    assert round(got[2].distance_m, 2) == 1979.27 and not got[2].within_geofence
    assert round(got[3].distance_m, 2) == 144.55 and got[3].within_geofence
    assert round(got[4].distance_m, 2) == 155.67 and not got[4].within_geofence
    for i in (5, 6, 8, 9):
        assert (got[i].has_fix, got[i].distance_m, got[i].within_geofence) == (False, 0.0, False)
    assert got[7].within_geofence and got[7].radius_m == 0.0
    assert got[10].within_geofence


def test_single_punch_opens_a_shift(spark):
    punches = _df(spark, "punches", [
        {"punch_id": 1, "tenant_id": "t1", "employee_id": 3, "ts": T0, "latitude": 41.3910970,
         "longitude": 2.1548569, "received_at": T0}])
    (row,) = A.pair_punches(punches).collect()
    assert (row.check_in_latitude, row.check_in_longitude, row.check_out) == (41.3910970, 2.1548569, None)


def test_repeated_and_unlocated_punches(spark):
    rows = [{"punch_id": i, "tenant_id": "t1", "employee_id": 3, "ts": T0 + dt.timedelta(hours=i),
             "latitude": lat, "longitude": lon, "received_at": T0} for i, lat, lon in
            [(1, 1.0, 1.0), (2, None, 2.0), (3, 0.0, 0.0), (4, 4.0, 4.0), (5, 5.0, 5.0)]]
    punches = _df(spark, "punches", rows + rows[:2])
    shifts = {r.in_punch_id: r for r in A.pair_punches(punches).collect()}
    assert sorted(shifts) == [1, 3, 5]
    assert shifts[1].check_out_latitude is None and shifts[1].check_out_longitude is None
    assert shifts[3].check_in_latitude == 0.0 and shifts[5].check_out is None


def test_attribution_cases(spark):
    orders = spark.createDataFrame([(10, "t1", 7, []), (11, "t1", None, [])],
                                   "id bigint, tenant_id string, salesperson_employee_id bigint, "
                                   "deliveries array<struct<id:bigint,name:string,salesperson_employee_id:bigint,"
                                   "state:string,scheduled_date:timestamp>>")
    invoices = _df(spark, "invoices", [
        {"id": 1, "tenant_id": "t1", "move_type": "out_invoice", "order_id": 11, "salesperson_employee_id": None},
        {"id": 2, "tenant_id": "t1", "move_type": "out_invoice", "order_id": 10, "salesperson_employee_id": 3},
        {"id": 3, "tenant_id": "t1", "move_type": "in_invoice", "order_id": None, "salesperson_employee_id": 9}])
    payments = _df(spark, "payments", [
        {"id": 1, "tenant_id": "t1", "collector_employee_id": None, "invoice_ids": [1, 2]},
        {"id": 2, "tenant_id": "t1", "collector_employee_id": 4, "invoice_ids": [1]},
        {"id": 3, "tenant_id": "t1", "collector_employee_id": None, "invoice_ids": []}])
    inv = {r.invoice_id: r.salesperson_employee_id for r in R.attribute_invoices(invoices, orders).collect()}
    assert inv == {1: None, 2: 7, 3: 9}
    pay = {r.payment_id: r.salesperson_employee_id
           for r in R.attribute_payments(payments, R.attribute_invoices(invoices, orders)).collect()}
    assert pay == {1: None, 2: 4, 3: None}
    employees = _df(spark, "employees", [{"id": 9, "tenant_id": "t1", "name": "E", "write_date": T0}])
    act = R.employee_activity(employees, orders, R.attribute_deliveries(orders),
                              R.attribute_invoices(invoices, orders),
                              R.attribute_payments(payments, R.attribute_invoices(invoices, orders))).collect()
    assert [(r.sale_order_count, r.delivery_count, r.invoice_count, r.payment_count) for r in act] == [(0, 0, 0, 0)]


def _changes(spark, rows):
    base = {"tenant_id": "t1", "actor_uid": 50, "write_ts": T0}
    return _df(spark, "changes", [{**base, **r} for r in rows])


def _config(spark, integration_uid):
    return spark.createDataFrame([("t1", "https://example.invalid", "s", integration_uid, "c")],
                                 "db string, webhook_url string, webhook_secret string, "
                                 "integration_uid bigint, connect_secret string")


def _sites(spark):
    return _df(spark, "sites", [{"id": 1, "tenant_id": "t1", "name": "Depot", "latitude": 40.0,
                                 "longitude": -3.0, "radius": 200.0}])


def test_punch_site_discovery_finds_off_site_cluster(spark):
    # Made-up punches: three employees punch repeatedly ~5 km from the only site.
    rows, pid = [], 0
    for emp in (1, 2, 3):
        for k in range(3):
            pid += 1
            rows.append({"punch_id": pid, "tenant_id": "t1", "employee_id": emp,
                         "ts": T0 + dt.timedelta(days=k, hours=emp), "latitude": 40.0451 + 0.00001 * k,
                         "longitude": -3.0001, "received_at": T0})
    pid += 1
    rows.append({"punch_id": pid, "tenant_id": "t1", "employee_id": 1, "ts": T0, "latitude": 40.0,
                 "longitude": -3.0, "received_at": T0})
    cells = A.punch_site_discovery(_df(spark, "punches", rows), _sites(spark)).collect()
    assert len(cells) == 1
    assert (cells[0].punches, cells[0].employees) == (9, 3)
    assert abs(cells[0].center_latitude - 40.04511) < 1e-4


def test_shift_trail_orders_stops_and_finds_site(spark):
    punches = _df(spark, "punches", [
        {"punch_id": 1, "tenant_id": "t1", "employee_id": 5, "ts": T0, "latitude": 40.0005,
         "longitude": -3.0, "received_at": T0},
        {"punch_id": 2, "tenant_id": "t1", "employee_id": 5, "ts": T0 + dt.timedelta(hours=8),
         "latitude": 40.0, "longitude": -3.0, "received_at": T0}])
    stops = _df(spark, "shift_visits", [
        {"id": i, "tenant_id": "t1", "employee_id": e, "date": None if h is None else T0 + dt.timedelta(hours=h)}
        for i, e, h in [(11, 5, 3), (10, 5, 1), (9, 5, 3), (11, 5, 3), (12, 5, 8), (13, 5, None), (14, None, 2)]])
    trail = A.shift_visit_trail(A.pair_punches(punches), _sites(spark), stops).collect()
    assert [(r.in_punch_id, r.site_id, r.stop_ids) for r in trail] == [(1, 1, [10, 9, 11])]


def test_search_lists_and_verdicts(spark):
    partners = _df(spark, "partners", [
        {"id": 1, "tenant_id": "t1", "name": "P", "partner_latitude": 25.1972, "partner_longitude": 55.2742,
         "write_date": T0}])
    visits = _df(spark, "visits", [
        _visit(1, 25.1972, 55.2742, purpose="sales"), _visit(2, 25.2150, 55.2742, purpose=None),
        _visit(3, 0.0, 0.0, purpose="survey")])
    scored = V.scored_current_visits(visits, partners)

    def ids(**kw):
        return sorted(r.id for r in V.search_visits(scored, **kw).collect())

    assert ids() == [1, 2, 3]
    assert ids(purposes=[]) == [1, 2, 3]
    assert ids(purposes=["sales", "survey"]) == [1, 3]
    assert ids(verdict="outside") == [2, 3]
    assert ids(verdict="within", purposes=["survey"]) == []
    with pytest.raises(ValueError):
        V.search_visits(scored, verdict="maybe")


def test_period_start_in_the_report_zone(spark):
    as_of = dt.datetime(2026, 3, 29, 12, 0)
    visits = _df(spark, "visits", [
        {**_visit(1, 1.0, 1.0), "check_in": dt.datetime(2026, 3, 28, 22, 59, 59)},
        {**_visit(2, 1.0, 1.0), "check_in": dt.datetime(2026, 3, 28, 23, 0, 0)},
        {**_visit(3, 1.0, 1.0), "check_in": dt.datetime(2026, 2, 28, 23, 0, 0)},
        {**_visit(4, 1.0, 1.0), "check_in": dt.datetime(2026, 4, 2, 8, 0, 0)},
        {**_visit(5, 1.0, 1.0), "check_in": None}])
    cur = V.current_visits(visits)
    today = sorted(r.id for r in V.visits_in_period(cur, "today", as_of, "Europe/Madrid").collect())
    month = sorted(r.id for r in V.visits_in_period(cur, "this_month", as_of, "Europe/Madrid").collect())
    assert today == [2, 4]
    assert month == [1, 2, 3, 4]


def test_site_rules(spark):
    sites = _df(spark, "sites", [
        {"id": 1, "tenant_id": "t1", "name": "Depot ", "latitude": 1.0, "longitude": 1.0, "radius": 0.0},
        {"id": 2, "tenant_id": "t1", "name": "", "latitude": None, "longitude": 1.0, "radius": None},
        {"id": 3, "tenant_id": "t1", "name": None, "latitude": 1.0, "longitude": None, "radius": 5.0}])
    got = {r.id: (r.name, r.violations) for r in A.conform_sites(sites).collect()}
    assert got[1] == ("Depot ", [])
    assert got[2][1] == ["missing_latitude", "missing_name", "missing_radius"]
    assert got[3][1] == ["missing_longitude", "missing_name"]


def test_visit_defaults_and_violations(spark):
    as_of = dt.datetime(2026, 6, 30, 12)
    visits = _df(spark, "visits", [
        {**_visit(1, 1.0, 1.0), "purpose": None, "state": None, "check_in": None, "company_id": None},
        {**_visit(2, 1.0, 1.0), "purpose": " sales", "outcome": "sold", "state": "cancel"},
        {**_visit(3, 1.0, 1.0, partner=None), "purpose": "Sales", "outcome": "no_order", "state": "done"}])
    got = {r.id: r for r in V.conform_visits(visits, as_of, 7).collect()}
    r1 = got[1]
    assert (r1.purpose, r1.state, r1.check_in, r1.company_id, r1.geofence_radius_m, r1.violations) == (
        "sales", "draft", as_of, 7, 150.0, [])
    assert got[2].violations == ["invalid_outcome", "invalid_purpose", "invalid_state"]
    assert got[3].violations == ["invalid_purpose", "missing_partner"]


def test_delivery_takes_own_rep_else_order_rep(spark):
    orders = spark.createDataFrame(
        [(10, "t1", 7, [(1, "D1", None, "done", T0), (2, "D2", 3, "done", T0)]), (11, "t1", None, [])],
        "id bigint, tenant_id string, salesperson_employee_id bigint, "
        "deliveries array<struct<id:bigint,name:string,salesperson_employee_id:bigint,"
        "state:string,scheduled_date:timestamp>>")
    got = {r.delivery_id: (r.order_id, r.salesperson_employee_id)
           for r in R.attribute_deliveries(orders).collect()}
    assert got == {1: (10, 7), 2: (10, 3)}


def test_pivot_keeps_null_rep_apart_from_totals(spark):
    partners = _df(spark, "partners", [
        {"id": 1, "tenant_id": "t1", "name": "P", "partner_latitude": 25.1972, "partner_longitude": 55.2742,
         "write_date": T0}])
    visits = _df(spark, "visits", [
        _visit(1, 25.1972, 55.2742), _visit(2, 0.0, 0.0),
        {**_visit(3, 25.1972, 55.2742), "salesperson_employee_id": None}])
    got = {(r.salesperson_employee_id, r.is_total): (r.inside, r.outside, r.total)
           for r in V.compliance_pivot(V.scored_current_visits(visits, partners)).collect()}
    assert got == {(5, False): (1, 1, 2), (None, False): (1, 0, 1), (None, True): (2, 1, 3)}


def test_customer_coverage_counts_and_days(spark):
    partners = _df(spark, "partners", [
        {"id": 1, "tenant_id": "t1", "name": "P", "partner_latitude": 25.1972, "partner_longitude": 55.2742,
         "write_date": T0},
        {"id": 2, "tenant_id": "t1", "name": "Q", "write_date": T0}])
    visits = _df(spark, "visits", [
        {**_visit(1, 25.1972, 55.2742), "check_in": dt.datetime(2026, 7, 2, 1)},
        {**_visit(2, 0.0, 0.0), "check_in": None}])
    scored = V.scored_current_visits(visits, partners)
    got = {r.partner_id: r for r in V.customer_coverage(partners, scored, dt.date(2026, 6, 30)).collect()}
    assert (got[1].visit_count, got[1].inside_count, got[1].days_since_last_visit) == (2, 1, -2)
    assert (got[2].visit_count, got[2].inside_count, got[2].last_check_in) == (0, 0, None)


def test_visit_counts_per_employee(spark):
    employees = _df(spark, "employees", [{"id": 5, "tenant_id": "t1", "name": "E", "write_date": T0},
                                         {"id": 6, "tenant_id": "t1", "name": "F", "write_date": T0}])
    visits = _df(spark, "visits", [
        _visit(1, 1.0, 1.0), {**_visit(2, 1.0, 1.0), "state": "cancel"},
        {**_visit(3, 1.0, 1.0), "salesperson_employee_id": 99},
        {**_visit(4, 1.0, 1.0), "salesperson_employee_id": None}])
    got = {r.employee_id: r.visit_count for r in V.visit_counts(employees, visits).collect()}
    assert got == {5: 2, 6: 0}


def test_employee_documents_invoices_are_customer_ones(spark):
    inv = spark.createDataFrame([("t1", 1, 5, "out_invoice"), ("t1", 2, 5, "in_invoice"),
                                 ("t1", 3, 6, "out_refund")],
                                "tenant_id string, invoice_id bigint, salesperson_employee_id bigint, "
                                "move_type string")
    got = sorted(r.document_id for r in R.employee_documents("invoice", [5, 6], invoices=inv).collect())
    assert got == [1, 3]
    with pytest.raises(ValueError):
        R.employee_documents("ticket", [5])

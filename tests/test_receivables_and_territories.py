"""Open receivables against payments worked off one by one; territories against their own rules."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from fieldops.operators import territories
from fieldops.operators.receivables import open_receivables
from fieldops.operators.territories import sales_territories
from fieldops.plans import analytics, attribution
from fieldops.sources.tables import SCHEMAS, read_table

AS_OF = dt.date(2026, 6, 30)


def _due_one_by_one(invoices, payments):
    due = {(i.tenant_id, i.id): i.amount_total for i in invoices if i.move_type == "out_invoice" and i.state == "posted"}
    made = [p for p in payments if p.payment_type == "inbound" and p.partner_type == "customer"
            and p.state in ("in_process", "paid") and p.amount > 0]
    for p in sorted(made, key=lambda p: (p.date or p.move_date or dt.date.max, p.id)):
        left = p.amount
        for i in p.invoice_ids:
            part = max(min(left, due.get((p.tenant_id, i), Decimal(0))), Decimal(0))
            if part:
                due[p.tenant_id, i] -= part
                left -= part
    return {k: v for k, v in due.items() if v > 0}


def test_dues_of_the_extracts(spark, sf_small):
    expected = _due_one_by_one(read_table(spark, sf_small, "invoices").collect(),
                               read_table(spark, sf_small, "payments").collect())
    rows = attribution.open_receivables(spark, sf_small).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.tenant_id, r.invoice_id): r.due for r in rows} == expected


def test_chain_of_payments_that_share_invoices(spark):
    """Each payment's second invoice is the next one's first, so dues depend on the whole chain."""
    n = 12
    invoices = spark.createDataFrame(
        [{"id": i, "tenant_id": "t", "move_type": "out_invoice", "state": "posted", "amount_total": Decimal(100),
          "invoice_date": None if i == n else AS_OF + dt.timedelta(days=1)} for i in range(n + 1)], SCHEMAS["invoices"])
    payments = spark.createDataFrame(
        [{"id": i, "tenant_id": "t", "payment_type": "inbound", "partner_type": "customer", "state": "paid",
          "amount": Decimal(110), "date": None, "move_date": AS_OF, "invoice_ids": [None, i, i, 999, i + 1]}
         for i in range(n)], SCHEMAS["payments"])
    orders = spark.createDataFrame([], SCHEMAS["sales_orders"])
    got = {r.invoice_id: (r.due, r.days_open) for r in open_receivables(invoices, payments, orders, AS_OF).collect()}
    expected = _due_one_by_one(invoices.collect(), payments.collect())
    assert got == {i: (due, None if i == n else -1) for (_, i), due in expected.items()}


def _check_division(rows, points, k):
    """``points``: (tenant, partner) -> (lat, lon)."""
    assert {(r.tenant_id, r.partner_id) for r in rows} == set(points) and len(rows) == len(points)
    for tenant in {r.tenant_id for r in rows}:
        mine = [r for r in rows if r.tenant_id == tenant]
        at = np.array([points[tenant, r.partner_id] for r in mine])
        scale = 111320 * np.array([1, np.cos(np.radians(at[:, 0].mean()))])
        centres = {r.territory: (r.centre_latitude, r.centre_longitude) for r in mine}
        assert sorted(centres) == list(range(1, min(k, len({tuple(p) for p in at})) + 1))
        assert len({(r.territory, r.centre_latitude, r.centre_longitude) for r in mine}) == len(centres)
        own = np.array([r.territory for r in mine])
        away = np.stack([np.hypot(*((at - centres[t]) * scale).T) for t in sorted(centres)], axis=1)
        assert (away[np.arange(len(own)), own - 1] <= away.min(axis=1) + 20).all()
        for t, centre in centres.items():
            assert np.hypot(*((at[own == t].mean(axis=0) - centre) * scale)) <= 20


def test_territories_of_the_extracts(spark, sf_small):
    points = {(p.tenant_id, p.id): (p.partner_latitude, p.partner_longitude)
              for p in read_table(spark, sf_small, "partners").collect() if p.partner_latitude and p.partner_longitude}
    _check_division(analytics.sales_territories(spark, sf_small).collect(), points, 12)


@pytest.mark.parametrize("k", [1, 3, 12])
def test_few_distinct_points(spark, k):
    analytics.work_root(spark)
    at = {("a", i): (40.0 + i % 4 * 0.1, -3.7) for i in range(30)} | {("b", 99): (41.1, 2.1)}
    partners = spark.createDataFrame(
        [{"id": i, "tenant_id": t, "partner_latitude": p[0], "partner_longitude": p[1]} for (t, i), p in at.items()]
        + [{"id": 100, "tenant_id": "c", "partner_latitude": 0.0, "partner_longitude": 1.0}], SCHEMAS["partners"])
    _check_division(sales_territories(partners, k).collect(), at, k)
    assert sales_territories(partners.where("id = 100"), k).count() == 0


def _drawn_customers(spark):
    analytics.work_root(spark)
    drawn = np.random.default_rng(5).normal([40.4, -3.7], 0.2, (3000, 2)).tolist()
    at = {("a", i): tuple(p) for i, p in enumerate(drawn)}
    return at, spark.createDataFrame(
        [{"id": i, "tenant_id": t, "partner_latitude": p[0], "partner_longitude": p[1]} for (t, i), p in at.items()],
        SCHEMAS["partners"])


def test_centres_settle_in_few_passes_over_the_customers(spark, monkeypatch):
    passes, nearest = [], territories._nearest
    monkeypatch.setattr(territories, "_nearest", lambda *a: passes.append(a) or nearest(*a))
    at, partners = _drawn_customers(spark)
    _check_division(sales_territories(partners, 12).collect(), at, 12)
    assert len(passes) <= 3


def test_division_holds_with_fewer_cells_than_customers(spark, monkeypatch):
    monkeypatch.setattr(territories, "MAX_CELLS", 300)
    at, partners = _drawn_customers(spark)
    _check_division(sales_territories(partners, 12).collect(), at, 12)

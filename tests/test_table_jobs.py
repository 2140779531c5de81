"""Jobs that maintain tables: idempotent reruns, late data, copy-once attribution."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldops.operators import visits as V
from fieldops.operators.delivery import SIGNATURE_HEADER
from fieldops.plans import attendance as att
from fieldops.plans import attribution as attr
from fieldops.plans import table_jobs as J
from fieldops.plans import visits as vis
from fieldops.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def _same(actual, expected, key):
    cols = expected.columns
    assert_same_rows(spark_rows(actual.select(*cols)), spark_rows(expected),
                     [cols.index(k) for k in key])


def test_visit_ingest_is_idempotent_and_quarantines(spark, sf_small, scratch):
    out = os.path.join(scratch, "ingest")
    first = J.visit_ingest(spark, sf_small, out_dir=out)
    again = J.visit_ingest(spark, sf_small, out_dir=out)
    _same(again, first, ["tenant_id", "id"])
    conformed = vis.conform_visits(spark, sf_small)
    clean = conformed.where(F.size("violations") == 0)
    assert first.count() == clean.count()
    assert first.select("tenant_id", "id").distinct().count() == first.count()
    scored = vis.visit_geofence(spark, sf_small).join(clean.select("tenant_id", "id"), ["tenant_id", "id"])
    _same(first.select("tenant_id", "id", "distance_m", "within_geofence"),
          scored.select("tenant_id", "id", "distance_m", "within_geofence"), ["tenant_id", "id"])


def test_visit_ingest_keeps_latest_across_runs(spark, sf_small, scratch):
    visits = read_table(spark, sf_small, "visits")
    partners = read_table(spark, sf_small, "partners")
    as_of = dt.datetime(2026, 6, 30, 12)
    out = os.path.join(scratch, "ingest")
    cutoff = dt.datetime(2026, 1, 1)
    J.ingest_visits(visits.where(F.col("write_date") >= cutoff), partners, out, as_of, 1)
    merged = J.ingest_visits(visits.where(F.col("write_date") < cutoff), partners, out, as_of, 1)
    whole = J.ingest_visits(visits, partners, os.path.join(scratch, "whole"), as_of, 1)
    _same(merged, whole, ["tenant_id", "id"])


def test_refresh_equals_full_rescore(spark, sf_small, scratch):
    """Rows rescored since a cutoff, replaced into a scoring made at the cutoff,
    give the scoring of everything now."""
    visits = read_table(spark, sf_small, "visits")
    partners = read_table(spark, sf_small, "partners")
    since = dt.datetime(2026, 3, 1)
    old_partners = partners.where(F.col("write_date") <= since).unionByName(
        partners.where(F.col("write_date") > since).withColumn("partner_latitude", F.lit(0.0)))
    old = V.scored_current_visits(visits.where(F.col("write_date") <= since), old_partners) \
        .select("tenant_id", "id", "distance_m", "within_geofence")
    fresh = V.rescore_changed(visits, partners, since)
    merged = old.join(fresh.select("tenant_id", "id"), ["tenant_id", "id"], "left_anti").unionByName(fresh)
    full = V.scored_current_visits(visits, partners).select("tenant_id", "id", "distance_m", "within_geofence")
    _same(merged, full, ["tenant_id", "id"])


def test_attribution_is_copied_once(spark, sf_small, scratch):
    out = os.path.join(scratch, "attr")
    first = J.document_attribution(spark, sf_small, out_dir=out)
    _same(first, attr.employee_activity(spark, sf_small), ["tenant_id", "employee_id"])
    orders = read_table(spark, sf_small, "sales_orders").withColumn(
        "salesperson_employee_id", F.lit(999_999).cast("bigint"))
    t = {n: read_table(spark, sf_small, n) for n in ("employees", "invoices", "payments")}
    J.attribute_documents(t["employees"], orders, t["invoices"], t["payments"], out)
    inv = spark.read.parquet(*[os.path.join(out, "invoices", d) for d in os.listdir(
        os.path.join(out, "invoices")) if d.startswith("part=")])
    assert inv.where(F.col("salesperson_employee_id") == 999_999).count() == 0
    assert inv.count() == t["invoices"].count()


def test_activity_counts_only_new_documents(spark, sf_small, scratch, monkeypatch):
    """In three runs over growing extracts, each batch of documents is counted once."""
    t = {n: read_table(spark, sf_small, n) for n in ("employees", "sales_orders", "invoices", "payments")}
    counted, count = [], J.R.rep_counts
    monkeypatch.setattr(J.R, "rep_counts", lambda docs: counted.append(docs.where("kind <> 'order'").count()) or count(docs))
    for share in (1, 2, 3):
        orders, invoices, payments = (t[n].where(F.col("id") % 3 < share) for n in ("sales_orders", "invoices", "payments"))
        got = J.attribute_documents(t["employees"], orders, invoices, payments, f"{scratch}/grown")
    written = [J.store.read_increments(spark, f"{scratch}/grown/{n}", schema) for n, schema in (
        ("deliveries", J.ATTRIBUTED_DELIVERY_SCHEMA), ("invoices", J.ATTRIBUTED_INVOICE_SCHEMA), ("payments", J.ATTRIBUTED_PAYMENT_SCHEMA))]
    assert sum(counted) == sum(w.count() for w in written) > 0
    _same(got, J.R.employee_activity(t["employees"], t["sales_orders"], *written), ["tenant_id", "employee_id"])


def test_attendance_shifts_repairs_late_punches(spark, sf_small, scratch):
    punches = read_table(spark, sf_small, "punches")
    employees = read_table(spark, sf_small, "employees")
    sites = read_table(spark, sf_small, "sites")
    out = os.path.join(scratch, "shifts")
    mid = punches.select(F.percentile_approx(F.unix_timestamp("received_at"), 0.5)).collect()[0][0]
    early = punches.where(F.unix_timestamp("received_at") <= mid)
    J.maintain_shifts(early, employees, sites, out)
    final = J.maintain_shifts(punches, employees, sites, out)
    expected = att.pair_punches(spark, sf_small)
    _same(final.select(*expected.columns), expected, ["in_punch_id"])
    again = J.maintain_shifts(punches, employees, sites, out)
    assert again.count() == final.count()


def test_outboxes_write_each_row_once(spark, sf_small, scratch):
    for job, key in ((J.catalog_event_outbox, ["tenant_id", "txn_id", "event"]),
                     (J.hr_event_outbox, ["tenant_id", "txn_id", "seq"]),
                     (J.payment_event_outbox, ["tenant_id", "txn_id", "seq"])):
        out = os.path.join(scratch, job.__name__)
        first = job(spark, sf_small, out_dir=out).count()
        df = job(spark, sf_small, out_dir=out)
        assert df.count() == first == df.select(*key).distinct().count()


def test_ticket_audit_reads_only_buckets_of_new_tickets(spark, sf_small, scratch, monkeypatch):
    attempts, users, cfg = (read_table(spark, sf_small, n) for n in ("ticket_attempts", "users", "tenant_config"))
    as_of, read, seen = dt.datetime(2026, 6, 30, 12), J.store.read_blocks, []
    monkeypatch.setattr(J.store, "read_blocks", lambda s, path, schema, blocks: seen.append(blocks) or read(s, path, schema, blocks))
    whole = J.audit_tickets(attempts, users, cfg, f"{scratch}/audit", as_of)
    one = attempts.join(whole.where("status = 'accepted'").orderBy("attempt_id").limit(1), "attempt_id", "left_semi")
    # Made up: an accepted ticket, presented once more.
    again = J.audit_tickets(one.withColumn("attempt_id", F.lit(50_000_000).cast("bigint")), users, cfg, f"{scratch}/audit", as_of)
    assert [r.status for r in again.where("attempt_id = 50000000").collect()] == ["replay"]
    assert len(seen[0]) > 1 and len(seen[1]) == 1 and again.count() == whole.count() + 1


def test_audit_that_stops_before_its_trail(spark, sf_tiny, scratch, monkeypatch):
    """Tickets marked as spent by a stopped run still go to the attempt they were accepted for."""
    with monkeypatch.context() as m:
        m.setattr(J.store, "append_new", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            J.ticket_audit(spark, sf_tiny, out_dir=f"{scratch}/stopped")
    _same(J.ticket_audit(spark, sf_tiny, out_dir=f"{scratch}/stopped"), J.ticket_audit(spark, sf_tiny, out_dir=f"{scratch}/whole"), ["attempt_id"])


def test_deliver_outbox_posts_once_and_logs_failures(spark, sf_small, scratch):
    class Stand:
        def post(self, url, body, headers, timeout):
            assert timeout == 10 and headers[SIGNATURE_HEADER].startswith("sha256=")
            if "lumen" in url:
                raise TimeoutError("stand-in timeout")
            return 202
    out = os.path.join(scratch, "deliver")
    log = J.deliver_outbox(spark, sf_small, transport=Stand(), out_dir=out)
    n = log.count()
    assert n == J.outbox_rows(spark, sf_small).join(
        read_table(spark, sf_small, "tenant_config").where(
            "coalesce(webhook_url, '') <> '' AND coalesce(webhook_secret, '') <> ''")
        .select(F.col("db").alias("tenant_id")), "tenant_id", "left_semi").count()
    failed = log.where(F.col("error").isNotNull())
    assert failed.where(~F.col("url").contains("lumen")).count() == 0
    assert J.deliver_outbox(spark, sf_small, transport=Stand(), out_dir=out).count() == n


def test_stopped_delivery_never_posts_twice(spark, sf_tiny, scratch):
    """A run dies half-way, its task is tried again, and a later run finds all rows written down."""
    posted = os.path.join(scratch, "posted")
    os.makedirs(posted)

    class DiesMidway:
        def post(self, url, body, headers, timeout):
            with open(os.path.join(posted, hashlib.sha256((url + body).encode()).hexdigest()), "a") as f:
                f.write("x")
            if len(os.listdir(posted)) > 20:
                os._exit(1)
            return 200

    class Counts(DiesMidway):
        def post(self, url, body, headers, timeout):
            raise AssertionError("nothing is left to post")

    out = os.path.join(scratch, "deliver")
    with pytest.raises(Exception, match="worker|abort|exit"):
        J.deliver_outbox(spark, sf_tiny, transport=DiesMidway(), out_dir=out).count()
    log = J.deliver_outbox(spark, sf_tiny, transport=Counts(), out_dir=out)
    taken = J.store.read_increments(spark, f"{out}/taken", J.ADDRESSED_SCHEMA)
    assert log.count() == taken.count() > 20 and log.where(F.col("error") != J.INTERRUPTED).count() == 0
    # Different transactions can have equal bodies.
    rows = Counter(hashlib.sha256((r.url + r.body).encode()).hexdigest() for r in taken.collect())
    assert all(os.path.getsize(os.path.join(posted, f)) <= rows[f] for f in os.listdir(posted))


def test_refresh_reads_only_blocks_of_moved_customers(spark, sf_small, scratch, monkeypatch):
    visits, partners = read_table(spark, sf_small, "visits"), read_table(spark, sf_small, "partners")
    as_of, since = dt.datetime(2026, 6, 30, 12), dt.datetime(2026, 6, 1)
    known = F.col("write_date") <= since
    J.ingest_visits(visits.where(known), partners.where(known), scratch, as_of, 1, ids_per_block=500)
    got = J.refresh_geofence(visits, partners, scratch, since, as_of, 1, ids_per_block=500)
    _same(got, V.rescore_changed(visits, partners, since), ["tenant_id", "id"])
    # A customer with few visits moves.
    stored = J.store.read_blocks(spark, f"{scratch}/scored", J.VISIT_STATE_SCHEMA).where("partner_id is not null")
    few = stored.groupBy("tenant_id", "partner_id").agg(F.collect_set(J._visit_block(500)).alias("blocks")).orderBy(F.size("blocks")).first()
    moved = partners.where((F.col("tenant_id") == few.tenant_id) & (F.col("id") == few.partner_id)).withColumn(
        "write_date", F.lit(dt.datetime(2027, 1, 1)))
    read, blocks = J.store.read_blocks, []
    monkeypatch.setattr(J.store, "read_blocks", lambda s, path, schema, names=None: blocks.append(names) or read(s, path, schema, names))
    J.rescore_moved_customers(spark, scratch, moved, dt.datetime(2026, 12, 1), ids_per_block=500)
    assert len(blocks) == 2 and all(set(few.blocks) <= set(b) for b in blocks)
    assert len(blocks[0]) < stored.select(J._visit_block(500)).distinct().count() / 2


def test_refresh_of_stored_table_rewrites_moved_customers(spark, sf_small, scratch):
    visits = read_table(spark, sf_small, "visits")
    partners = read_table(spark, sf_small, "partners")
    as_of = dt.datetime(2026, 6, 30, 12)
    out = os.path.join(scratch, "ingest")
    J.ingest_visits(visits, partners, out, as_of, 1)
    # Made-up move: every tenth customer is shifted about 1 km north after the cutoff.
    since = dt.datetime(2027, 1, 1)
    moved = (partners.withColumn("_m", F.col("id") % 10 == 0)
             .withColumn("partner_latitude", F.when(F.col("_m"), F.col("partner_latitude") + 0.01)
                         .otherwise(F.col("partner_latitude")))
             .withColumn("write_date", F.when(F.col("_m"), F.lit(dt.datetime(2027, 2, 1)))
                         .otherwise(F.col("write_date"))).drop("_m"))
    J.rescore_moved_customers(spark, out, moved, since)
    refreshed = J.store.read_blocks(spark, os.path.join(out, "scored"), J.VISIT_STATE_SCHEMA)
    fresh = J.ingest_visits(visits, moved, os.path.join(scratch, "fresh"), as_of, 1)
    _same(refreshed.select(*fresh.columns), fresh, ["tenant_id", "id"])


@pytest.mark.parametrize("job", ["attendance_shifts", "ticket_audit"])
def test_run_that_stops_before_its_last_write(spark, sf_tiny, scratch, monkeypatch, job):
    """The next run makes good what a stopped one left undone."""
    run = getattr(J, job)
    with monkeypatch.context() as m:
        m.setattr(J.store, "write_snapshot", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run(spark, sf_tiny, out_dir=f"{scratch}/stopped")
    again, whole = run(spark, sf_tiny, out_dir=f"{scratch}/stopped"), run(spark, sf_tiny, out_dir=f"{scratch}/whole")
    assert again.count() == whole.count() > 0 and again.exceptAll(whole).count() == 0
    if job == "ticket_audit":
        spent = [J.store.read_snapshot(spark, f"{scratch}/{d}/spent", J.SPENT_SCHEMA) for d in ("stopped", "whole")]
        assert spent[0].count() == spent[1].count() > 0 and spent[0].exceptAll(spent[1]).count() == 0


def test_visit_that_turns_invalid_leaves_the_scored_table(spark, sf_tiny, scratch):
    """One visit per block, so its block falls empty."""
    t = J.Tables(spark, sf_tiny)
    good = (J.V.conform_visits(t.visits, J.D.AS_OF, 1).where("size(violations) = 0")
            .select(*t.visits.columns).orderBy("id").limit(1))
    ingest = lambda v: J.ingest_visits(v, t.partners, scratch, J.D.AS_OF, 1, ids_per_block=1)
    assert ingest(good).count() == 1 and J.read_quarantine(spark, scratch).count() == 0
    bad = good.withColumn("outcome", F.lit("sold")).withColumn("write_date", F.expr("write_date + interval 1 day"))
    assert ingest(bad).count() == 0 and J.read_quarantine(spark, scratch).count() == 1
    mended = good.withColumn("write_date", F.expr("write_date + interval 2 days"))
    assert ingest(mended).count() == 1 and J.read_quarantine(spark, scratch).count() == 0


def test_refreshed_visit_tables_equal_a_full_ingest(spark, sf_small, scratch):
    t, since = J.Tables(spark, sf_small), dt.datetime(2026, 3, 1)
    known = F.col("write_date") <= J.instant(since)
    J.ingest_visits(t.visits.where(known), t.partners.where(known), f"{scratch}/kept", J.D.AS_OF, 1)
    full = J.ingest_visits(t.visits, t.partners, f"{scratch}/full", J.D.AS_OF, 1)
    for _ in range(2):
        kept = J.refresh_scored_visits(t.visits, t.partners, f"{scratch}/kept", since)
        assert {r[0] for r in kept.select("rescored").distinct().collect()} == {True, False}
        _same(kept.drop("rescored"), full, ["tenant_id", "id"])
        _same(J.read_quarantine(spark, f"{scratch}/kept"), J.read_quarantine(spark, f"{scratch}/full"),
              ["tenant_id", "id"])

"""Jobs that maintain written tables: ingest, attribution, shifts, outboxes, audit.

Each job reads the extracts, merges them into its tables under ``out_dir``
(see ``fieldops.sources.store``) and returns the table it maintains.  Every
job is idempotent: rerunning it over the same input, or after a failure
part-way, writes no row twice and yields the same table.  Without ``out_dir``
the tables live under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.functions.instants import instant
from fieldops.operators import attendance as A
from fieldops.operators import attribution as R
from fieldops.operators import catalog as C
from fieldops.operators import notifications as N
from fieldops.operators import tickets as K
from fieldops.operators import visits as V
from fieldops.operators.delivery import (ADDRESSED_SCHEMA, DELIVERY_LOG_SCHEMA, INTERRUPTED, HttpTransport, addressed,
                                         deliver)
from fieldops.plans import defaults as D
from fieldops.plans.notifications import _hr_envelopes, _payment_envelopes
from fieldops.sources import store
from fieldops.sources.changes import committed_changes
from fieldops.sources.tables import Tables
from fieldops.session import work_root

# --- visits ---------------------------------------------------------------

VISIT_STATE_SCHEMA = (
    "tenant_id string, id bigint, partner_id bigint, salesperson_employee_id bigint, "
    "company_id bigint, check_in timestamp, check_in_latitude double, check_in_longitude double, "
    "purpose string, outcome string, state string, "
    "geofence_radius_m double, write_date timestamp, violations array<string>, has_fix boolean, "
    "distance_m double, within_geofence boolean")
SCORED_VISIT_COLUMNS = ("tenant_id", "id", "partner_id", "salesperson_employee_id", "check_in",
                        "purpose", "outcome", "state", "geofence_radius_m", "distance_m",
                        "within_geofence")


def _state_columns() -> list[str]:
    return [f.split()[0] for f in VISIT_STATE_SCHEMA.split(", ")]


IDS_PER_BLOCK = 1_000_000

# Which blocks hold visits to a customer, so that a moved one doesn't need the whole table.
_CUSTOMER_BLOCKS = "customer-blocks"
_CUSTOMER_BLOCK_SCHEMA = "tenant_id string, partner_id bigint, block_name string"


def _visit_block(ids_per_block: int):
    return F.concat_ws("-", F.col("tenant_id"), (F.col("id") / ids_per_block).cast("bigint").cast("string"))


def ingest_visits(raw_visits: DataFrame, partners: DataFrame, out_dir: str, as_of: dt.datetime,
                  default_company_id: int, ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Conform, upsert by (tenant_id, id) keeping the latest write_date, score
    new versions, and write the scored and quarantine tables.

    The tables are kept in blocks of consecutive visit ids per tenant.  ERP ids
    grow with time, so new visits and edits of recent ones touch only the
    newest blocks; a run reads and rewrites just the blocks its input touches
    (their names, at most one per block, are the only rows brought to the
    driver) and every other block keeps its files.  Only versions that win
    the upsert are scored; stored rows keep their verdict (moved customers are
    handled by ``rescore_moved_customers``).  The merged rows are checkpointed
    once and written to both tables.
    """
    spark = raw_visits.sparkSession
    work_root(spark)
    scored_dir, quarantine_dir = f"{out_dir}/scored", f"{out_dir}/quarantine"
    conformed = V.conform_visits(raw_visits, as_of, default_company_id)
    incoming = (conformed.select(*[c for c in _state_columns()
                                   if c not in ("has_fix", "distance_m", "within_geofence")])
                .withColumn("has_fix", F.lit(None).cast("boolean"))
                .withColumn("distance_m", F.lit(None).cast("double"))
                .withColumn("within_geofence", F.lit(None).cast("boolean"))
                .withColumn("_incoming", F.lit(True))
                .withColumn("_block", _visit_block(ids_per_block)))
    touched = [r[0] for r in incoming.select("_block").distinct().collect()]
    stored = (store.read_blocks(spark, scored_dir, VISIT_STATE_SCHEMA, touched)
              .unionByName(store.read_blocks(spark, quarantine_dir, VISIT_STATE_SCHEMA, touched))
              .withColumn("_incoming", F.lit(False))
              .withColumn("_block", _visit_block(ids_per_block)))
    w = Window.partitionBy("tenant_id", "id").orderBy(F.col("write_date").desc(), F.col("_incoming"))
    merged = (stored.unionByName(incoming).withColumn("_r", F.row_number().over(w))
              .where(F.col("_r") == 1).drop("_r"))
    rescored = (V.score_visits(merged.where("_incoming").drop("has_fix", "distance_m", "within_geofence"),
                               partners)
                .select(*_state_columns(), "_block"))
    current = (merged.where(~F.col("_incoming")).select(*_state_columns(), "_block")
               .unionByName(rescored).checkpoint())
    # Written first: an entry for a block that a stopped run never wrote does no harm.
    store.append_new(current.where("partner_id is not null").select("tenant_id", "partner_id", F.col("_block").alias("block_name")).distinct(),
                     f"{out_dir}/{_CUSTOMER_BLOCKS}", ["tenant_id", "partner_id", "block_name"], _CUSTOMER_BLOCK_SCHEMA)
    store.write_blocks(current.where(F.size("violations") == 0), scored_dir, "_block", touched)
    store.write_blocks(current.where(F.size("violations") > 0), quarantine_dir, "_block", touched)
    return store.read_blocks(spark, scored_dir, VISIT_STATE_SCHEMA).select(*SCORED_VISIT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current visits held back by ``ingest_visits``, with their violations."""
    return store.read_blocks(spark, f"{out_dir}/quarantine", VISIT_STATE_SCHEMA)


def visit_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 as_of: dt.datetime = D.AS_OF,
                 default_company_id: int = D.DEFAULT_COMPANY_ID) -> DataFrame:
    """Conform, upsert, score and write the visit table and its quarantine; returns the scored table."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or store.default_table_dir(spark, "visit_ingest", base_dir)
    return ingest_visits(t.visits, t.partners, out_dir, as_of, default_company_id)


def rescore_moved_customers(spark: SparkSession, out_dir: str, partners: DataFrame,
                            since: dt.datetime, ids_per_block: int = IDS_PER_BLOCK) -> None:
    """Give stored visits whose customer was written after ``since`` a new
    verdict, in the scored table and in quarantine.  Only the blocks holding
    such visits are read and written as a new version."""
    work_root(spark)
    moved = partners.where(F.col("write_date") > instant(since)).select(
        "tenant_id", F.col("id").alias("partner_id"))
    index = store.read_increments(spark, f"{out_dir}/{_CUSTOMER_BLOCKS}", _CUSTOMER_BLOCK_SCHEMA)
    touched = [r[0] for r in index.join(moved, ["tenant_id", "partner_id"], "left_semi").select("block_name").distinct().collect()]
    for table in ("scored", "quarantine"):
        stored = store.read_blocks(spark, f"{out_dir}/{table}", VISIT_STATE_SCHEMA, touched).withColumn(
            "_block", _visit_block(ids_per_block))
        rescored = V.score_visits(stored.join(moved, ["tenant_id", "partner_id"], "left_semi")
                                  .drop("has_fix", "distance_m", "within_geofence"), partners)
        merged = (stored.join(moved, ["tenant_id", "partner_id"], "left_anti").select(*_state_columns(), "_block")
                  .unionByName(rescored.select(*_state_columns(), "_block")))
        store.write_blocks(merged.checkpoint(), f"{out_dir}/{table}", "_block")


def refresh_scored_visits(visits: DataFrame, partners: DataFrame, out_dir: str, since: dt.datetime,
                          as_of: dt.datetime = D.AS_OF, default_company_id: int = D.DEFAULT_COMPANY_ID,
                          ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Bring the tables of ``ingest_visits`` from ``since`` up to date.

    Takes in the visit versions written later, then gives all visits of
    customers written later a new verdict, in the scored table and in
    quarantine.  Both tables then equal a full ingest.  Rerunning it, also
    after a stop part-way, changes nothing more.  Returns the scored table;
    ``rescored`` marks the visits that this refresh is about.
    """
    spark = visits.sparkSession
    ingest_visits(visits.where(F.col("write_date") > instant(since)), partners, out_dir, as_of,
                  default_company_id, ids_per_block)
    rescore_moved_customers(spark, out_dir, partners, since, ids_per_block)
    moved = partners.where(F.col("write_date") > instant(since)).select(
        "tenant_id", F.col("id").alias("partner_id"), F.lit(True).alias("_moved"))
    return (store.read_blocks(spark, f"{out_dir}/scored", VISIT_STATE_SCHEMA)
            .join(moved, ["tenant_id", "partner_id"], "left")
            .select(*SCORED_VISIT_COLUMNS,
                    (F.col("_moved").isNotNull() | (F.col("write_date") > instant(since))).alias("rescored")))


def refresh_geofence(visits: DataFrame, partners: DataFrame, out_dir: str, since: dt.datetime,
                     as_of: dt.datetime = D.AS_OF, default_company_id: int = D.DEFAULT_COMPANY_ID,
                     ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Merge new verdicts into the tables of ``ingest_visits`` and return them:
    those of visits written after ``since`` or whose customer was."""
    spark = visits.sparkSession
    scored = refresh_scored_visits(visits, partners, out_dir, since, as_of, default_company_id, ids_per_block)
    held = read_quarantine(spark, out_dir)
    moved = partners.where(F.col("write_date") > instant(since)).select("tenant_id", F.col("id").alias("partner_id"))
    changed = held.where(F.col("write_date") > instant(since)).unionByName(
        held.where(F.col("write_date") <= instant(since)).join(moved, ["tenant_id", "partner_id"], "left_semi"))
    columns = ["tenant_id", "id", "distance_m", "within_geofence"]
    return scored.where("rescored").select(*columns).unionByName(changed.select(*columns))


# --- attribution ----------------------------------------------------------

ATTRIBUTED_INVOICE_SCHEMA = ("tenant_id string, invoice_id bigint, order_id bigint, move_type string, "
                             "salesperson_employee_id bigint")
ATTRIBUTED_DELIVERY_SCHEMA = ("tenant_id string, delivery_id bigint, order_id bigint, "
                              "salesperson_employee_id bigint")
ATTRIBUTED_PAYMENT_SCHEMA = "tenant_id string, payment_id bigint, salesperson_employee_id bigint"
ACTIVITY_SCHEMA = ("tenant_id string, employee_id bigint, sale_order_count bigint, delivery_count bigint, "
                   "invoice_count bigint, payment_count bigint")


def attribute_documents(employees: DataFrame, sales_orders: DataFrame, invoices: DataFrame,
                        payments: DataFrame, out_dir: str) -> DataFrame:
    """Attribute documents not yet written and refresh per-rep activity.

    Attribution is copied when a document first appears: rows already written
    keep their rep even if the order's rep later changes.  For the same reason
    their counts per rep never change: they are stored with each batch of
    documents, and a run counts only batches that have none yet.  Orders can
    change reps and are counted anew.
    """
    spark = employees.sparkSession
    inv_dir, dlv_dir, pay_dir = f"{out_dir}/invoices", f"{out_dir}/deliveries", f"{out_dir}/payments"
    store.append_new(R.attribute_invoices(invoices, sales_orders), inv_dir,
                     ["tenant_id", "invoice_id"], ATTRIBUTED_INVOICE_SCHEMA)
    store.append_new(R.attribute_deliveries(sales_orders), dlv_dir,
                     ["tenant_id", "delivery_id"], ATTRIBUTED_DELIVERY_SCHEMA)
    inv = store.read_increments(spark, inv_dir, ATTRIBUTED_INVOICE_SCHEMA)
    store.append_new(R.attribute_payments(payments, inv), pay_dir,
                     ["tenant_id", "payment_id"], ATTRIBUTED_PAYMENT_SCHEMA)
    counts = R.rep_counts(R.rep_documents(orders=sales_orders))
    for kind, table, schema in (("deliveries", dlv_dir, ATTRIBUTED_DELIVERY_SCHEMA), ("invoices", inv_dir, ATTRIBUTED_INVOICE_SCHEMA),
                                ("payments", pay_dir, ATTRIBUTED_PAYMENT_SCHEMA)):
        counted = f"{out_dir}/counts/{kind}"
        for number, batch in store.increments_without(spark, table, counted, schema):
            store.append_new(R.rep_counts(R.rep_documents(**{kind: batch})), counted, ["tenant_id", "employee_id"],
                             ACTIVITY_SCHEMA, number, check_existing=False)
        counts = counts.unionByName(store.read_increments(spark, counted, ACTIVITY_SCHEMA))
    activity = R.activity_of_counts(employees, counts)
    store.write_snapshot(activity, f"{out_dir}/activity")
    return store.read_snapshot(spark, f"{out_dir}/activity", ACTIVITY_SCHEMA)


def document_attribution(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attribute new documents once, write them and the per-rep activity; returns the activity."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or store.default_table_dir(spark, "document_attribution", base_dir)
    return attribute_documents(t.employees, t.sales_orders, t.invoices, t.payments, out_dir)


# --- attendance -----------------------------------------------------------

PUNCH_SCHEMA = ("punch_id bigint, tenant_id string, employee_id bigint, ts timestamp, latitude double, "
                "longitude double, received_at timestamp")
SHIFT_SCHEMA = ("tenant_id string, employee_id bigint, in_punch_id bigint, check_in timestamp, "
                "check_out timestamp, check_in_latitude double, check_in_longitude double, "
                "check_out_latitude double, check_out_longitude double, in_compliant boolean, "
                "out_compliant boolean")


def maintain_shifts(punches: DataFrame, employees: DataFrame, sites: DataFrame, out_dir: str) -> DataFrame:
    """Merge newly arrived punches and re-pair only the employees they touch.

    A late punch shifts the in/out parity of every later punch of its
    employee, so those employees are paired again from their stored punches;
    every other employee's shifts are carried over.  Who is touched follows from
    the two tables (an employee with more stored punches than the shifts hold),
    not from what this run appended, so a run that stopped between the writes
    is made good by the next.
    """
    spark = punches.sparkSession
    punch_dir, shift_dir = f"{out_dir}/punches", f"{out_dir}/shifts"
    store.append_new(A.distinct_punches(punches).select(*[f.split()[0] for f in PUNCH_SCHEMA.split(", ")]),
                     punch_dir, ["punch_id"], PUNCH_SCHEMA)
    old = store.read_snapshot(spark, shift_dir, SHIFT_SCHEMA)
    stored = store.read_increments(spark, punch_dir, PUNCH_SCHEMA)
    person = ["tenant_id", "employee_id"]
    paired = old.groupBy(*person).agg((F.count("*") + F.count("check_out")).alias("n"))
    touched = stored.groupBy(*person).agg(F.count("*").alias("n")).join(paired, [*person, "n"], "left_anti").select(*person)
    if touched.isEmpty():
        return old
    repaired = A.shifts_with_compliance(
        stored.join(touched, ["tenant_id", "employee_id"], "left_semi"), employees, sites)
    kept = old.join(touched, ["tenant_id", "employee_id"], "left_anti")
    store.write_snapshot(kept.unionByName(repaired), shift_dir)
    return store.read_snapshot(spark, shift_dir, SHIFT_SCHEMA)


def attendance_shifts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the shift table with site compliance current as punches arrive; returns it."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or store.default_table_dir(spark, "attendance_shifts", base_dir)
    return maintain_shifts(t.punches, t.employees, t.sites, out_dir)


# --- outboxes -------------------------------------------------------------

BATCH_OUTBOX_SCHEMA = ("tenant_id string, txn_id bigint, event string, body string, signature string, "
                       "sent_epoch bigint")
EVENT_OUTBOX_SCHEMA = ("tenant_id string, txn_id bigint, seq bigint, dedupe_key string, body string, "
                       "signature string, sent_epoch bigint")


def _batch_rows(t: Tables, committed: DataFrame, sent_at: dt.datetime) -> DataFrame:
    bodies = C.batch_bodies(C.catalog_batches(C.catalog_dirty(committed)),
                            C.stock_batches(C.stock_changes(committed)))
    return N.sign_bodies(bodies, t.tenant_config, sent_at)


def catalog_event_outbox(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         sent_at: dt.datetime = D.SENT_AT) -> DataFrame:
    """Signed catalog-changed and stock-changed batches appended to the outbox once."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or store.default_table_dir(spark, "catalog_event_outbox", base_dir)
    rows = _batch_rows(t, committed_changes(t.changes), sent_at).select(
        *[f.split()[0] for f in BATCH_OUTBOX_SCHEMA.split(", ")])
    store.append_new(rows, out_dir, ["tenant_id", "txn_id", "event"], BATCH_OUTBOX_SCHEMA)
    return store.read_increments(spark, out_dir, BATCH_OUTBOX_SCHEMA)


def _event_outbox(spark: SparkSession, base_dir: str, out_dir: str | None, job: str, sent_at,
                  envelopes) -> DataFrame:
    t = Tables(spark, base_dir)
    out_dir = out_dir or store.default_table_dir(spark, job, base_dir)
    rows = N.sign_bodies(envelopes(t, committed_changes(t.changes)), t.tenant_config,
                         sent_at).select(*N.OUTBOX_COLUMNS)
    store.append_new(rows, out_dir, ["tenant_id", "txn_id", "seq"], EVENT_OUTBOX_SCHEMA)
    return store.read_increments(spark, out_dir, EVENT_OUTBOX_SCHEMA)


def hr_event_outbox(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    sent_at: dt.datetime = D.SENT_AT) -> DataFrame:
    """Signed leave, employee and attendance notifications appended once each."""
    return _event_outbox(spark, base_dir, out_dir, "hr_event_outbox", sent_at, _hr_envelopes)


def payment_event_outbox(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         sent_at: dt.datetime = D.SENT_AT) -> DataFrame:
    """Signed payment-received events appended once each."""
    return _event_outbox(spark, base_dir, out_dir, "payment_event_outbox", sent_at, _payment_envelopes)


def outbox_rows(spark: SparkSession, base_dir: str, sent_at: dt.datetime = D.SENT_AT) -> DataFrame:
    """Every signed event of the change log in one shape (catalog and stock
    batches carry ``seq`` 0; employee events carry their message key)."""
    t = Tables(spark, base_dir)
    committed = committed_changes(t.changes)
    batches = _batch_rows(t, committed, sent_at).withColumn("dedupe_key", F.lit(None).cast("string"))
    events = N.sign_bodies(_hr_envelopes(t, committed).unionByName(_payment_envelopes(t, committed)),
                           t.tenant_config, sent_at).withColumnRenamed("msg_key", "event")
    cols = ["tenant_id", "txn_id", "seq", "event", "dedupe_key", "body", "signature", "sent_epoch"]
    return batches.select(*cols).unionByName(events.select(*cols))


def deliver_outbox(spark: SparkSession, base_dir: str, transport=None, out_dir: str | None = None,
                   sent_at: dt.datetime = D.SENT_AT) -> DataFrame:
    """Post every outbox row not yet attempted, once; returns the delivery log.

    A run first writes down which rows it is about to post.  Rows written down
    by an earlier run are never posted again; if that run stopped before it
    logged them, they are logged as interrupted.  The default transport is
    plain HTTP.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or store.default_table_dir(spark, "deliver_outbox", base_dir)
    key = ["tenant_id", "txn_id", "seq", "event"]
    taken_dir, log_dir = f"{out_dir}/taken", f"{out_dir}/log"
    left_over = (store.read_increments(spark, taken_dir, ADDRESSED_SCHEMA)
                 .join(store.read_increments(spark, log_dir, DELIVERY_LOG_SCHEMA).select(*key), key, "left_anti")
                 .select(*key, "dedupe_key", "url", F.lit(None).cast("int").alias("status"), F.lit(INTERRUPTED).alias("error"),
                         F.lit(None).cast("timestamp").alias("attempted_at")))
    store.append_new(left_over, log_dir, key, DELIVERY_LOG_SCHEMA, check_existing=False)
    taken = store.append_new(addressed(outbox_rows(spark, base_dir, sent_at), t.tenant_config), taken_dir, key, ADDRESSED_SCHEMA)
    store.append_new(deliver(taken, transport or HttpTransport()), log_dir, key, DELIVERY_LOG_SCHEMA, check_existing=False)
    return store.read_increments(spark, log_dir, DELIVERY_LOG_SCHEMA)


# --- tickets --------------------------------------------------------------

AUDIT_SCHEMA = ("attempt_id bigint, tenant_id string, ts timestamp, jti string, uid bigint, "
                "operator string, status string, reason string, remote_addr string")
SPENT_SCHEMA = ("tenant_id string, jti string, user_id bigint, operator string, remote_addr string, "
                "create_date timestamp")


# Every ticket ever accepted and the attempt it was accepted for.
SPENT_INDEX_SCHEMA = "tenant_id string, jti string, attempt_id bigint"
SPENT_BUCKETS = 256


def audit_tickets(attempts: DataFrame, users: DataFrame, tenant_config: DataFrame, out_dir: str,
                  as_of: dt.datetime, buckets: int = SPENT_BUCKETS) -> DataFrame:
    """Classify attempts not yet audited, never accept a ticket already spent,
    append the audit trail, merge accepted tickets into the spent table and
    purge spent tickets older than seven days.

    Accepted tickets are also kept for good, in ``buckets`` by the hash of the
    ticket (the same number in every run), so a ticket purged after seven days
    still cannot be accepted again.  A run reads and rewrites only the buckets
    that its new tickets fall in.  They are written before the trail: if a run
    stops in between, the next finds the attempt that each ticket went to and
    accepts that one.
    """
    spark = attempts.sparkSession
    work_root(spark)
    audit_dir, spent_dir, index_dir = f"{out_dir}/audit", f"{out_dir}/spent", f"{out_dir}/spent-index"
    low, high = attempts.agg(F.min("attempt_id"), F.max("attempt_id")).first()
    trail = store.read_increments(spark, audit_dir, AUDIT_SCHEMA)
    # Attempt ids grow with time, so the range spares reading most of the trail.
    audited = trail.where(F.col("attempt_id").between(low, high)).select("attempt_id")
    new = K.classify_tickets(attempts.join(audited, "attempt_id", "left_anti"), users, tenant_config).checkpoint()
    bucket = F.pmod(F.xxhash64("tenant_id", "jti"), F.lit(buckets)).cast("string")
    touched = [r[0] for r in new.where("reason is null").select(bucket).distinct().collect()]
    index = store.read_blocks(spark, index_dir, SPENT_INDEX_SCHEMA, touched)
    statuses = K.detect_replays(new, index)
    if touched:
        accepted = statuses.where(F.col("status") == K.ACCEPTED).select("tenant_id", "jti", "attempt_id")
        merged = index.unionByName(accepted).distinct().withColumn("_bucket", bucket)
        store.write_blocks(merged.hint("rebalance", "_bucket"), index_dir, "_bucket", touched)
    store.append_new(statuses.select(*[f.split()[0] for f in AUDIT_SCHEMA.split(", ")]),
                     audit_dir, ["attempt_id"], AUDIT_SCHEMA, check_existing=False)
    # From the trail, so tickets of a run that stopped here are not missed.
    trail = store.read_increments(spark, audit_dir, AUDIT_SCHEMA)
    cutoff = instant(as_of) - F.expr(f"INTERVAL {K.SPENT_RETENTION.days} DAYS")
    store.write_snapshot(K.spent_tickets(trail.where(F.col("ts") >= cutoff)), spent_dir)
    return trail.select("attempt_id", "tenant_id", "ts", "jti", "uid", "operator", "status", "reason")


def ticket_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 as_of: dt.datetime = D.AS_OF) -> DataFrame:
    """Audit new attempts, keep the spent-ticket table and return the audit trail."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or store.default_table_dir(spark, "ticket_audit", base_dir)
    return audit_tickets(t.ticket_attempts, t.users, t.tenant_config, out_dir, as_of)

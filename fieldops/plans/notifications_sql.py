"""DuckDB SQL stating what the event jobs return (bodies are compared parsed,
so the body-bearing jobs are tested in Python instead)."""

from fieldops.plans.catalog_sql import _COMMITTED, _id

_EMPLOYEE = _id("after['employee_id']")

LEAVE_EVENTS = f"""WITH {_COMMITTED}
SELECT tenant_id, txn_id, seq, record_id AS leave_id, {_EMPLOYEE} AS employee_id,
  'hr_leave' AS category,
  CASE after['state'] WHEN 'validate' THEN 'hr_leave.approved' ELSE 'hr_leave.refused' END AS msg_key,
  coalesce(after['leave_type'], '') AS leave_type,
  '/notifications/leave/' || record_id AS route,
  'hr_leave:' || record_id || ':' || after['state'] AS dedupe_key
FROM cc WHERE model = 'hr.leave' AND coalesce(list_contains(changed_fields, 'state'), false)
  AND after['state'] IN ('validate', 'refuse') AND {_EMPLOYEE} IS NOT NULL"""

EMPLOYEE_EVENTS = f"""WITH {_COMMITTED},
ev AS (
  SELECT cc.*, CASE
      WHEN coalesce(list_has_any(changed_fields, ['department_id', 'job_id', 'parent_id', 'work_location_id']), false)
        THEN 'back_office.assignment_changed'
      WHEN coalesce(list_has_any(changed_fields, ['job_title', 'work_email', 'mobile_phone', 'work_phone']), false)
        THEN 'back_office.profile_updated' END AS msg_key
  FROM cc LEFT JOIN tenant_config t ON t.db = cc.tenant_id
  WHERE model = 'hr.employee' AND op = 'write' AND record_id IS NOT NULL
    AND (t.integration_uid IS NULL OR t.integration_uid <> cc.actor_uid))
SELECT tenant_id, txn_id, seq, record_id AS employee_id, 'back_office' AS category, msg_key,
  '/notifications/profile/' || record_id AS route,
  'back_office:employee:' || record_id || ':' || msg_key || ':' || strftime(write_ts, '%Y-%m-%d %H:%M:%S')
    AS dedupe_key
FROM ev WHERE msg_key IS NOT NULL"""

ATTENDANCE_EDIT_EVENTS = f"""WITH {_COMMITTED}
SELECT cc.tenant_id, txn_id, seq, record_id AS attendance_id, {_EMPLOYEE} AS employee_id,
  'back_office' AS category, 'back_office.attendance_edited' AS msg_key,
  '/notifications/attendance/' || record_id AS route,
  'back_office:attendance:' || record_id || ':' || strftime(write_ts, '%Y-%m-%d %H:%M:%S') AS dedupe_key
FROM cc JOIN tenant_config t ON t.db = cc.tenant_id
WHERE model = 'hr.attendance' AND op = 'write' AND record_id IS NOT NULL
  AND coalesce(list_has_any(changed_fields, ['check_in', 'check_out']), false)
  AND t.integration_uid IS NOT NULL AND t.integration_uid <> cc.actor_uid
  AND {_EMPLOYEE} IS NOT NULL"""

PAYMENT_EVENTS = f"""WITH {_COMMITTED},
pays AS (
  SELECT * FROM payments
  WHERE payment_type = 'inbound' AND partner_type = 'customer' AND partner_id IS NOT NULL),
listed AS (
  SELECT tenant_id, id AS payment_id, generate_subscripts(invoice_ids, 1) AS pos,
    unnest(invoice_ids) AS inv FROM pays),
first_pos AS (SELECT tenant_id, payment_id, inv, min(pos) AS pos FROM listed GROUP BY ALL),
refs AS (
  SELECT f.tenant_id, f.payment_id, string_agg(i.name, ', ' ORDER BY f.pos) AS names
  FROM first_pos f JOIN invoices i ON i.tenant_id = f.tenant_id AND i.id = f.inv
  WHERE coalesce(i.name, '') <> '' GROUP BY ALL)
SELECT cc.tenant_id, cc.txn_id, cc.seq, p.id AS payment_id, p.partner_id,
  coalesce(pt.name, '') AS customer_name, p.amount, coalesce(p.currency, '') AS currency,
  coalesce(nullif(p.journal_name, ''), nullif(p.method_line_name, ''), '') AS method,
  coalesce(nullif(r.names, ''), nullif(p.memo, ''), nullif(p.ref, ''), '') AS invoice_ref,
  coalesce(strftime(coalesce(p.date, p.move_date), '%Y-%m-%d'), '') AS payment_date,
  'payment.received:' || p.id AS dedupe_key
FROM cc JOIN pays p ON p.tenant_id = cc.tenant_id AND p.id = cc.record_id
LEFT JOIN refs r ON r.tenant_id = p.tenant_id AND r.payment_id = p.id
LEFT JOIN partners pt ON pt.tenant_id = p.tenant_id AND pt.id = p.partner_id
WHERE cc.model = 'account.payment' AND cc.op = 'post'"""

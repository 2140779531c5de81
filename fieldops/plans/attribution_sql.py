"""DuckDB SQL stating what the attribution jobs return."""

_INVOICES = """
inv AS (
  SELECT i.tenant_id, i.id AS invoice_id, i.order_id, i.move_type,
    coalesce(o.salesperson_employee_id, i.salesperson_employee_id) AS salesperson_employee_id
  FROM invoices i LEFT JOIN sales_orders o ON o.tenant_id = i.tenant_id AND o.id = i.order_id)"""

_DELIVERIES = """
dlv AS (
  SELECT tenant_id, d.id AS delivery_id, order_id,
    coalesce(d.salesperson_employee_id, order_rep) AS salesperson_employee_id
  FROM (SELECT tenant_id, id AS order_id, salesperson_employee_id AS order_rep,
          unnest(deliveries) AS d FROM sales_orders))"""

_PAYMENTS = f"""{_INVOICES},
pay AS (
  SELECT p.tenant_id, p.id AS payment_id,
    coalesce(p.collector_employee_id, inv.salesperson_employee_id) AS salesperson_employee_id
  FROM payments p LEFT JOIN inv ON inv.tenant_id = p.tenant_id AND inv.invoice_id = p.invoice_ids[1])"""

ATTRIBUTED_INVOICES = f"WITH {_INVOICES} SELECT * FROM inv"
ATTRIBUTED_DELIVERIES = f"WITH {_DELIVERIES} SELECT * FROM dlv"
ATTRIBUTED_PAYMENTS = f"WITH {_PAYMENTS} SELECT * FROM pay"

_ACTIVITY = f"""{_PAYMENTS}, {_DELIVERIES},
activity AS (
  SELECT e.tenant_id, e.id AS employee_id,
    (SELECT count(*) FROM sales_orders o WHERE o.tenant_id = e.tenant_id
       AND o.salesperson_employee_id = e.id) AS sale_order_count,
    (SELECT count(*) FROM dlv WHERE dlv.tenant_id = e.tenant_id
       AND dlv.salesperson_employee_id = e.id) AS delivery_count,
    (SELECT count(*) FROM inv WHERE inv.tenant_id = e.tenant_id AND inv.salesperson_employee_id = e.id
       AND inv.move_type IN ('out_invoice', 'out_refund')) AS invoice_count,
    (SELECT count(*) FROM pay WHERE pay.tenant_id = e.tenant_id
       AND pay.salesperson_employee_id = e.id) AS payment_count
  FROM employees e)"""

EMPLOYEE_ACTIVITY = f"WITH {_ACTIVITY} SELECT * FROM activity"

DOCUMENTS_BY_SALESPERSON = f"""WITH {_INVOICES}, {_DELIVERIES}
SELECT tenant_id, 'order' AS kind, salesperson_employee_id, count(*) AS document_count
FROM sales_orders GROUP BY ALL
UNION ALL SELECT tenant_id, 'delivery', salesperson_employee_id, count(*) FROM dlv GROUP BY ALL
UNION ALL SELECT tenant_id, 'invoice', salesperson_employee_id, count(*) FROM inv GROUP BY ALL"""

CUSTOMER_INVOICES_OF_REPS_1_TO_5 = f"""WITH {_INVOICES}
SELECT tenant_id, salesperson_employee_id AS employee_id, invoice_id AS document_id FROM inv
WHERE move_type IN ('out_invoice', 'out_refund') AND salesperson_employee_id IN (1, 2, 3, 4, 5)"""

PAYMENTS_BY_REP_MONTH = f"""WITH {_PAYMENTS}
SELECT p.tenant_id, pay.salesperson_employee_id, p.currency,
  CAST(date_trunc('month', coalesce(p.date, p.move_date)) AS DATE) AS month,
  CAST(sum(p.amount) AS DECIMAL(38, 2)) AS amount, count(*) AS payment_count
FROM payments p JOIN pay ON pay.tenant_id = p.tenant_id AND pay.payment_id = p.id
WHERE p.payment_type = 'inbound' AND p.partner_type = 'customer' AND p.state <> 'canceled'
  AND coalesce(p.date, p.move_date) IS NOT NULL
GROUP BY ALL"""

_CURRENT_SCORED = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY write_date DESC) AS rn
    FROM visits) WHERE rn = 1),
scored AS (
  SELECT c.tenant_id, c.salesperson_employee_id,
    coalesce(c.check_in_latitude <> 0 AND c.check_in_longitude <> 0
             AND p.partner_latitude <> 0 AND p.partner_longitude <> 0, false) AS has_fix,
    2 * 6371000.0 * asin(sqrt(least(1.0,
        pow(sin(radians(p.partner_latitude - c.check_in_latitude) / 2), 2)
        + cos(radians(c.check_in_latitude)) * cos(radians(p.partner_latitude))
          * pow(sin(radians(p.partner_longitude - c.check_in_longitude) / 2), 2)))) AS d,
    coalesce(c.geofence_radius_m, 150.0) AS radius_m
  FROM current c LEFT JOIN partners p ON p.tenant_id = c.tenant_id AND p.id = c.partner_id),
per_rep AS (
  SELECT tenant_id, salesperson_employee_id AS employee_id, count(*) AS visits,
    count(*) FILTER (WHERE has_fix) AS with_fix,
    count(*) FILTER (WHERE has_fix AND d <= radius_m) AS inside
  FROM scored WHERE salesperson_employee_id IS NOT NULL GROUP BY ALL)"""

REP_SCORECARD = f"""WITH {_ACTIVITY}, {_CURRENT_SCORED}
SELECT a.tenant_id, a.employee_id, coalesce(r.visits, 0) AS visits,
  coalesce(r.with_fix, 0) AS with_fix, coalesce(r.inside, 0) AS inside,
  CASE WHEN coalesce(r.with_fix, 0) > 0 THEN r.inside / r.with_fix END AS inside_rate,
  a.sale_order_count AS orders, a.delivery_count AS deliveries, a.invoice_count AS invoices,
  a.payment_count AS payments
FROM activity a LEFT JOIN per_rep r ON r.tenant_id = a.tenant_id AND r.employee_id = a.employee_id"""

ORDER_VISIT_MATCH_7_DAYS = """
WITH current AS (
  SELECT tenant_id, partner_id, id, salesperson_employee_id, check_in, outcome FROM visits
  QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY write_date DESC) = 1)
SELECT o.tenant_id, o.id AS order_id, o.partner_id, v.id AS visit_id,
  v.salesperson_employee_id AS visit_rep_id, v.check_in AS visit_check_in,
  CASE WHEN v.id IS NOT NULL THEN coalesce(v.outcome = 'order_placed', false) END AS reported
FROM sales_orders o LEFT JOIN current v ON v.tenant_id = o.tenant_id AND v.partner_id = o.partner_id
  AND v.check_in BETWEEN o.date_order - INTERVAL 7 DAY AND o.date_order
QUALIFY row_number() OVER (PARTITION BY o.tenant_id, o.id ORDER BY v.check_in DESC NULLS LAST, v.id DESC) = 1"""


CUSTOMER_STATEMENTS = """WITH entries AS (
  SELECT tenant_id, partner_id, invoice_date AS entry_date,
    CASE move_type WHEN 'out_invoice' THEN 'invoice' ELSE 'refund' END AS kind, id AS document_id,
    CASE move_type WHEN 'out_invoice' THEN amount_total ELSE -amount_total END AS amount
  FROM invoices WHERE state = 'posted' AND move_type IN ('out_invoice', 'out_refund')
  UNION ALL
  SELECT tenant_id, partner_id, coalesce(date, move_date), 'payment', id,
    CASE payment_type WHEN 'inbound' THEN -amount ELSE amount END
  FROM payments WHERE partner_type = 'customer' AND state IN ('in_process', 'paid'))
SELECT tenant_id, partner_id, row_number() OVER w AS entry_no, entry_date, kind, document_id, amount,
  sum(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS balance
FROM entries WHERE partner_id IS NOT NULL
WINDOW w AS (PARTITION BY tenant_id, partner_id ORDER BY entry_date NULLS LAST, kind = 'payment', document_id)"""

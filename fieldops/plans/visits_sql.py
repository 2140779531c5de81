"""DuckDB SQL stating what the visit jobs return, over views named like the
extracts.  The tests compare each job with its statement."""

from fieldops.plans import defaults as D

_CURRENT = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY write_date DESC) AS rn
    FROM visits) WHERE rn = 1)"""

_SCORED = _CURRENT + """,
scored AS (
  SELECT c.*,
    coalesce(c.check_in_latitude <> 0 AND c.check_in_longitude <> 0
             AND p.partner_latitude <> 0 AND p.partner_longitude <> 0, false) AS has_fix,
    CASE WHEN coalesce(c.check_in_latitude <> 0 AND c.check_in_longitude <> 0
             AND p.partner_latitude <> 0 AND p.partner_longitude <> 0, false)
      THEN 2 * 6371000.0 * asin(sqrt(least(1.0,
        pow(sin(radians(p.partner_latitude - c.check_in_latitude) / 2), 2)
        + cos(radians(c.check_in_latitude)) * cos(radians(p.partner_latitude))
          * pow(sin(radians(p.partner_longitude - c.check_in_longitude) / 2), 2))))
      ELSE 0.0 END AS distance_m,
    coalesce(c.geofence_radius_m, 150.0) AS radius_m,
    p.write_date AS customer_write_date
  FROM current c LEFT JOIN partners p ON p.tenant_id = c.tenant_id AND p.id = c.partner_id),
scored_v AS (SELECT *, has_fix AND distance_m <= radius_m AS within_geofence FROM scored)"""

VISIT_DISTANCE = f"""WITH {_SCORED}
SELECT tenant_id, id, partner_id, has_fix, distance_m FROM scored_v"""

VISIT_GEOFENCE = f"""WITH {_SCORED}
SELECT tenant_id, id, has_fix, distance_m, radius_m, within_geofence FROM scored_v"""

_AS_OF = f"TIMESTAMP '{D.AS_OF.isoformat(sep=' ')}'"

CONFORMED_VISITS = f"""WITH {_CURRENT},
d AS (
  SELECT tenant_id, id, partner_id, salesperson_employee_id,
    coalesce(company_id, {D.DEFAULT_COMPANY_ID}) AS company_id,
    coalesce(check_in, {_AS_OF}) AS check_in,
    coalesce(purpose, 'sales') AS purpose, outcome, coalesce(state, 'draft') AS state,
    coalesce(geofence_radius_m, 150.0) AS geofence_radius_m
  FROM current)
SELECT *,
  list_sort(list_filter([
    CASE WHEN outcome IS NOT NULL AND outcome NOT IN ('order_placed','no_order','follow_up','no_contact')
         THEN 'invalid_outcome' END,
    CASE WHEN purpose NOT IN ('sales','collection','survey','delivery','other') THEN 'invalid_purpose' END,
    CASE WHEN state NOT IN ('draft','open','done') THEN 'invalid_state' END,
    CASE WHEN partner_id IS NULL THEN 'missing_partner' END], lambda x: x IS NOT NULL)) AS violations
FROM d"""

COMPLIANCE_PIVOT = f"""WITH {_SCORED}
SELECT tenant_id, salesperson_employee_id, false AS is_total,
  count(*) FILTER (WHERE within_geofence) AS inside,
  count(*) FILTER (WHERE NOT within_geofence) AS outside, count(*) AS total
FROM scored_v GROUP BY tenant_id, salesperson_employee_id
UNION ALL
SELECT tenant_id, NULL, true, count(*) FILTER (WHERE within_geofence),
  count(*) FILTER (WHERE NOT within_geofence), count(*)
FROM scored_v GROUP BY tenant_id"""

COMPLIANCE_SERIES = f"""WITH {_SCORED}
SELECT tenant_id, salesperson_employee_id, within_geofence, count(*) AS visit_count
FROM scored_v GROUP BY ALL"""

VISIT_COUNTS = f"""WITH {_CURRENT},
n AS (SELECT tenant_id, salesperson_employee_id AS employee_id, count(*) AS c FROM current
      WHERE salesperson_employee_id IS NOT NULL GROUP BY ALL)
SELECT e.tenant_id, e.id AS employee_id, coalesce(n.c, 0) AS visit_count
FROM employees e LEFT JOIN n ON n.tenant_id = e.tenant_id AND n.employee_id = e.id"""

VISIT_BREAKDOWN_BY_MONTH = f"""WITH {_SCORED}
SELECT tenant_id, salesperson_employee_id, partner_id, purpose, within_geofence,
  CAST(date_trunc('month', check_in) AS DATE) AS period_start, count(*) AS visit_count
FROM scored_v GROUP BY ALL"""

RECENT_VISITS_10 = f"""WITH {_CURRENT}
SELECT * FROM (
  SELECT tenant_id, CAST(row_number() OVER (PARTITION BY tenant_id
      ORDER BY check_in DESC NULLS FIRST, id DESC) AS INTEGER) AS rank, id, check_in
  FROM current) WHERE rank <= 10"""

# Midnight of the 1st of the report month in the report zone, as a UTC instant.
_MONTH_START = (f"timezone('UTC', timezone('{D.REPORT_TZ}', "
                f"date_trunc('month', timezone('{D.REPORT_TZ}', timezone('UTC', {_AS_OF})))))")

VISITS_THIS_MONTH = f"""WITH {_CURRENT}
SELECT tenant_id, id, check_in FROM current WHERE check_in >= {_MONTH_START}"""

SEARCH_VISITS_OUTSIDE_SALES_OPEN = f"""WITH {_SCORED}
SELECT tenant_id, id FROM scored_v
WHERE salesperson_employee_id IN (1, 2, 3) AND purpose IN ('sales', 'collection')
  AND state IN ('open', 'done') AND NOT within_geofence"""


def _decimal_text(x: str) -> str:
    fixed = f"printf('%.7f', coalesce({x}, 0.0))"
    trimmed = f"regexp_replace({fixed}, '0+$', '')"
    return f"(CASE WHEN {trimmed} LIKE '%.' THEN {trimmed} || '0' ELSE {trimmed} END)"


LOCATION_LINKS = f"""WITH {_CURRENT}
SELECT tenant_id, id,
  'http://maps.google.com/maps?q=' || {_decimal_text('check_in_latitude')} || ','
    || {_decimal_text('check_in_longitude')} AS check_in_map,
  'http://maps.google.com/maps?q=' || {_decimal_text('check_out_latitude')} || ','
    || {_decimal_text('check_out_longitude')} AS check_out_map
FROM current"""

_SINCE = f"TIMESTAMP '{D.REFRESH_SINCE.isoformat(sep=' ')}'"

REFRESHED_GEOFENCE = f"""WITH {_SCORED}
SELECT tenant_id, id, distance_m, within_geofence FROM scored_v
WHERE write_date > {_SINCE} OR customer_write_date > {_SINCE}"""

VISIT_COMPLIANCE_THIS_MONTH = f"""WITH {_SCORED}, m AS (SELECT * FROM scored_v WHERE check_in >= {_MONTH_START})
SELECT tenant_id, salesperson_employee_id, false AS is_total,
  count(*) FILTER (WHERE within_geofence) AS inside,
  count(*) FILTER (WHERE NOT within_geofence) AS outside, count(*) AS total
FROM m GROUP BY tenant_id, salesperson_employee_id
UNION ALL
SELECT tenant_id, NULL, true, count(*) FILTER (WHERE within_geofence),
  count(*) FILTER (WHERE NOT within_geofence), count(*)
FROM m GROUP BY tenant_id"""

CUSTOMER_COVERAGE = f"""WITH {_SCORED},
a AS (SELECT tenant_id, partner_id, count(*) AS n, count(*) FILTER (WHERE within_geofence) AS i,
        max(check_in) AS last_check_in
      FROM scored_v WHERE partner_id IS NOT NULL GROUP BY ALL)
SELECT p.tenant_id, p.id AS partner_id, coalesce(a.n, 0) AS visit_count,
  coalesce(a.i, 0) AS inside_count, a.last_check_in,
  CAST(DATE '{D.AS_OF_DATE.isoformat()}' - CAST(a.last_check_in AS DATE) AS INTEGER)
    AS days_since_last_visit
FROM partners p LEFT JOIN a ON a.tenant_id = p.tenant_id AND a.partner_id = p.id"""

_CONFORM_SITES_BODY = """
SELECT tenant_id, id, name, latitude, longitude, radius, company_id,
  list_filter([
    CASE WHEN latitude IS NULL THEN 'missing_latitude' END,
    CASE WHEN longitude IS NULL THEN 'missing_longitude' END,
    CASE WHEN name IS NULL OR name = '' THEN 'missing_name' END,
    CASE WHEN radius IS NULL THEN 'missing_radius' END], lambda x: x IS NOT NULL) AS violations
FROM sites"""

DATA_QUALITY_REPORT = f"""WITH cv AS ({CONFORMED_VISITS}),
cs AS ({_CONFORM_SITES_BODY})
SELECT tenant_id, 'visits' AS source, rule, count(*) AS violating_rows
FROM (SELECT tenant_id, unnest(list_distinct(violations)) AS rule FROM cv) GROUP BY ALL
UNION ALL
SELECT tenant_id, 'sites', rule, count(*)
FROM (SELECT tenant_id, unnest(list_distinct(violations)) AS rule FROM cs) GROUP BY ALL"""

REP_DAILY_TRAVEL = f"""WITH {_CURRENT},
v AS (
  SELECT tenant_id, salesperson_employee_id, id, check_in, CAST(check_in AS DATE) AS day,
    check_in_latitude AS lat, check_in_longitude AS lon,
    coalesce(check_in_latitude <> 0 AND check_in_longitude <> 0, false) AS fix
  FROM current WHERE salesperson_employee_id IS NOT NULL AND check_in IS NOT NULL),
legs AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon FROM v WHERE fix
  WINDOW w AS (PARTITION BY tenant_id, salesperson_employee_id, day ORDER BY check_in, id)),
travel AS (
  SELECT tenant_id, salesperson_employee_id, day, count(*) AS n_fix,
    sum(CASE WHEN plat IS NOT NULL THEN 2 * 6371000.0 * asin(sqrt(least(1.0,
        pow(sin(radians(lat - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) END) AS m
  FROM legs GROUP BY ALL),
counts AS (SELECT tenant_id, salesperson_employee_id, day, count(*) AS visits FROM v GROUP BY ALL)
SELECT c.tenant_id, c.salesperson_employee_id, c.day, c.visits, coalesce(t.n_fix, 0) AS visits_with_fix,
  coalesce(t.m, 0.0) AS travel_m
FROM counts c LEFT JOIN travel t USING (tenant_id, salesperson_employee_id, day)"""

IMPOSSIBLE_TRAVEL = f"""WITH {_CURRENT},
legs AS (
  SELECT tenant_id, id AS visit_id, lag(id) OVER w AS previous_visit_id, salesperson_employee_id,
    2 * 6371000.0 * asin(sqrt(least(1.0,
      pow(sin(radians(check_in_latitude - lag(check_in_latitude) OVER w) / 2), 2)
      + cos(radians(lag(check_in_latitude) OVER w)) * cos(radians(check_in_latitude))
        * pow(sin(radians(check_in_longitude - lag(check_in_longitude) OVER w) / 2), 2)))) AS metres,
    (epoch_us(check_in) - lag(epoch_us(check_in)) OVER w) / 1e6 AS seconds
  FROM current
  WHERE salesperson_employee_id IS NOT NULL AND check_in IS NOT NULL
    AND check_in_latitude <> 0 AND check_in_longitude <> 0
  WINDOW w AS (PARTITION BY tenant_id, salesperson_employee_id ORDER BY check_in, id))
SELECT *, CASE WHEN seconds > 0 THEN 3.6 * metres / seconds END AS speed_kmh FROM legs
WHERE previous_visit_id IS NOT NULL
  AND CASE WHEN seconds > 0 THEN 3.6 * metres / seconds > 150 ELSE metres > 0 END"""


REUSED_VISIT_PROOFS = """WITH latest AS (
  SELECT DISTINCT ON (tenant_id, id) * FROM visits ORDER BY tenant_id, id, write_date DESC),
used AS (
  SELECT tenant_id, id, partner_id, salesperson_employee_id, check_in, 'signature' AS kind, signature AS proof FROM latest
  UNION ALL
  SELECT tenant_id, id, partner_id, salesperson_employee_id, check_in, 'photo', photo FROM latest)
SELECT v.tenant_id, v.id AS visit_id, v.kind, v.partner_id, v.salesperson_employee_id,
  arg_min(e.id, (e.check_in, e.id)) AS first_visit_id,
  arg_min({'rep': e.salesperson_employee_id}, (e.check_in, e.id)).rep AS first_rep_id
FROM used v JOIN used e ON e.tenant_id = v.tenant_id AND e.kind = v.kind AND e.proof = v.proof
  AND e.partner_id <> v.partner_id AND (e.check_in < v.check_in OR e.check_in = v.check_in AND e.id < v.id)
WHERE octet_length(v.proof) > 0
GROUP BY ALL"""

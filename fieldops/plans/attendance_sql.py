"""DuckDB SQL stating what the attendance jobs return."""

_PUNCHES = "punch AS (SELECT DISTINCT ON (punch_id) * FROM punches)"

CONFORMED_SITES = """
SELECT tenant_id, id, name, latitude, longitude, radius, company_id,
  list_filter([
    CASE WHEN latitude IS NULL THEN 'missing_latitude' END,
    CASE WHEN longitude IS NULL THEN 'missing_longitude' END,
    CASE WHEN name IS NULL OR name = '' THEN 'missing_name' END,
    CASE WHEN radius IS NULL THEN 'missing_radius' END], lambda x: x IS NOT NULL) AS violations
FROM sites"""

_ASSIGNED = """
assigned AS (
  SELECT DISTINCT e.tenant_id, e.id AS employee_id, s.id AS site_id, s.name AS site_name, s.company_id
  FROM (SELECT tenant_id, id, unnest(site_ids) AS site_id FROM employees) e
  JOIN sites s ON s.tenant_id = e.tenant_id AND s.id = e.site_id)"""

ASSIGNED_SITES = f"WITH {_ASSIGNED} SELECT * FROM assigned"

_SHIFTS = f"""{_PUNCHES},
seq AS (
  SELECT tenant_id, employee_id, punch_id, ts,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END AS lat,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END AS lon,
    row_number() OVER w AS n, lead(ts) OVER w AS next_ts,
    lead(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) OVER w AS next_lat,
    lead(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) OVER w AS next_lon
  FROM punch WINDOW w AS (PARTITION BY tenant_id, employee_id ORDER BY ts, punch_id)),
shifts AS (
  SELECT tenant_id, employee_id, punch_id AS in_punch_id, ts AS check_in, next_ts AS check_out,
    lat AS check_in_latitude, lon AS check_in_longitude,
    next_lat AS check_out_latitude, next_lon AS check_out_longitude
  FROM seq WHERE n % 2 = 1)"""

PAIRED_PUNCHES = f"WITH {_SHIFTS} SELECT * FROM shifts"

_COMPLIANCE = f"""{_PUNCHES}, {_ASSIGNED},
bound AS (SELECT tenant_id, id FROM employees WHERE traceable_type = 'Company Site'),
cand AS (
  SELECT p.tenant_id, p.punch_id, p.employee_id, a.site_id,
    CASE WHEN a.site_id IS NOT NULL AND s.radius IS NOT NULL
           AND p.latitude <> 0 AND p.longitude <> 0 AND s.latitude <> 0 AND s.longitude <> 0
      THEN 2 * 6371000.0 * asin(sqrt(least(1.0,
        pow(sin(radians(s.latitude - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(s.latitude))
          * pow(sin(radians(s.longitude - p.longitude) / 2), 2)))) END AS d,
    s.radius
  FROM punch p
  JOIN bound b ON b.tenant_id = p.tenant_id AND b.id = p.employee_id
  LEFT JOIN assigned a ON a.tenant_id = p.tenant_id AND a.employee_id = p.employee_id
  LEFT JOIN sites s ON s.tenant_id = a.tenant_id AND s.id = a.site_id),
best AS (
  SELECT tenant_id, punch_id, employee_id,
    arg_min(site_id, (d, site_id)) FILTER (WHERE d <= radius) AS site_id,
    min(d) FILTER (WHERE d <= radius) AS distance_m
  FROM cand GROUP BY ALL),
compliance AS (
  SELECT tenant_id, punch_id, employee_id, site_id IS NOT NULL AS compliant, site_id, distance_m
  FROM best)"""

SITE_COMPLIANCE = f"WITH {_COMPLIANCE} SELECT * FROM compliance"

SITE_COMPLIANCE_SUMMARY = f"""WITH {_COMPLIANCE}
SELECT c.tenant_id, c.employee_id, CAST(date_trunc('month', p.ts) AS DATE) AS month,
  count(*) AS punches, count(*) FILTER (WHERE c.compliant) AS compliant,
  count(*) FILTER (WHERE coalesce(p.latitude = 0 OR p.longitude = 0, true)) AS no_fix,
  count(*) FILTER (WHERE c.compliant) / count(*) AS compliant_rate
FROM compliance c JOIN punch p USING (punch_id) GROUP BY ALL"""

VISITS_WITHIN_SHIFTS = f"""WITH {_SHIFTS},
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY write_date DESC) AS rn
    FROM visits) WHERE rn = 1)
SELECT v.tenant_id, v.id AS visit_id, v.salesperson_employee_id, s.in_punch_id
FROM current v LEFT JOIN shifts s
  ON s.tenant_id = v.tenant_id AND s.employee_id = v.salesperson_employee_id
 AND s.check_in <= v.check_in AND (s.check_out IS NULL OR v.check_in < s.check_out)
WHERE v.check_in IS NOT NULL AND v.salesperson_employee_id IS NOT NULL"""


def _decimal_text(x: str) -> str:
    fixed = f"printf('%.7f', coalesce({x}, 0.0))"
    trimmed = f"regexp_replace({fixed}, '0+$', '')"
    return f"(CASE WHEN {trimmed} LIKE '%.' THEN {trimmed} || '0' ELSE {trimmed} END)"


SHIFT_LOCATION_LINKS = f"""WITH {_SHIFTS}
SELECT tenant_id, employee_id, in_punch_id,
  'http://maps.google.com/maps?q=' || {_decimal_text('check_in_latitude')} || ','
    || {_decimal_text('check_in_longitude')} AS check_in_map,
  'http://maps.google.com/maps?q=' || {_decimal_text('check_out_latitude')} || ','
    || {_decimal_text('check_out_longitude')} AS check_out_map
FROM shifts"""

STOP_LOCATION_LINKS = f"""SELECT DISTINCT tenant_id, id,
  'http://maps.google.com/maps?q=' || {_decimal_text('check_in_latitude')} || ','
    || {_decimal_text('check_in_longitude')} AS check_in_map,
  'http://maps.google.com/maps?q=' || {_decimal_text('check_out_latitude')} || ','
    || {_decimal_text('check_out_longitude')} AS check_out_map
FROM shift_visits"""

_NEAREST = """
  (SELECT arg_min(s.id, (d, s.id)) FROM (
     SELECT s.id, 2 * 6371000.0 * asin(sqrt(least(1.0,
         pow(sin(radians(s.latitude - {lat}) / 2), 2)
         + cos(radians({lat})) * cos(radians(s.latitude))
           * pow(sin(radians(s.longitude - {lon}) / 2), 2)))) AS d, s.radius
     FROM sites s WHERE s.tenant_id = {tenant} AND s.radius IS NOT NULL
       AND s.latitude <> 0 AND s.longitude <> 0) s WHERE d <= radius)"""

SITE_UTILISATION = f"""WITH {_SHIFTS},
located AS (
  SELECT p.*, {_NEAREST.format(lat="p.latitude", lon="p.longitude", tenant="p.tenant_id")} AS site_id
  FROM punch p WHERE p.latitude <> 0 AND p.longitude <> 0),
usage AS (
  SELECT tenant_id, site_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS punches,
    count(DISTINCT employee_id) AS employees
  FROM located WHERE site_id IS NOT NULL GROUP BY ALL),
opened AS (
  SELECT tenant_id, site_id, CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS n FROM (
    SELECT sh.*, {_NEAREST.format(lat="sh.check_in_latitude", lon="sh.check_in_longitude",
                                  tenant="sh.tenant_id")} AS site_id
    FROM shifts sh WHERE sh.check_in_latitude <> 0 AND sh.check_in_longitude <> 0)
  WHERE site_id IS NOT NULL GROUP BY ALL)
SELECT u.tenant_id, u.site_id, s.name AS site_name, u.month, u.punches, u.employees,
  coalesce(o.n, 0) AS shifts_opened
FROM usage u JOIN sites s ON s.tenant_id = u.tenant_id AND s.id = u.site_id
LEFT JOIN opened o ON o.tenant_id = u.tenant_id AND o.site_id = u.site_id AND o.month = u.month"""

DAILY_WORKED_HOURS = f"""WITH {_SHIFTS},
days AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', check_in),
      greatest(check_in, coalesce(check_out - INTERVAL 1 MICROSECOND, check_in)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM shifts)
SELECT tenant_id, employee_id, day,
  coalesce(sum(epoch_us(least(check_out, day + INTERVAL 1 DAY)) - epoch_us(greatest(check_in, CAST(day AS TIMESTAMP))))
           FILTER (WHERE check_out IS NOT NULL), 0) / 3.6e9 AS worked_hours,
  count(*) FILTER (WHERE CAST(check_in AS DATE) = day) AS shifts,
  count(*) FILTER (WHERE CAST(check_in AS DATE) = day AND check_out IS NULL) AS open_shifts
FROM days GROUP BY ALL"""

SHIFT_VISIT_TRAIL = f"""WITH {_SHIFTS},
stops AS (SELECT DISTINCT ON (tenant_id, id) * FROM shift_visits),
held AS (
  SELECT s.in_punch_id, list(v.id ORDER BY v.date, v.id) AS stop_ids
  FROM shifts s JOIN stops v ON v.tenant_id = s.tenant_id AND v.employee_id = s.employee_id
    AND s.check_in <= v.date AND (s.check_out IS NULL OR v.date < s.check_out)
  GROUP BY ALL),
near AS (
  SELECT s.in_punch_id, w.id, w.radius, 2 * 6371000.0 * asin(sqrt(least(1.0,
      pow(sin(radians(w.latitude - s.check_in_latitude) / 2), 2)
      + cos(radians(s.check_in_latitude)) * cos(radians(w.latitude))
        * pow(sin(radians(w.longitude - s.check_in_longitude) / 2), 2)))) AS d
  FROM shifts s JOIN sites w USING (tenant_id)
  WHERE s.check_in_latitude <> 0 AND s.check_in_longitude <> 0 AND w.latitude <> 0 AND w.longitude <> 0),
site AS (SELECT in_punch_id, arg_min(id, (d, id)) AS site_id FROM near WHERE d <= radius GROUP BY ALL)
SELECT s.tenant_id, s.employee_id, s.in_punch_id, s.check_in, s.check_out, site.site_id,
  coalesce(held.stop_ids, []) AS stop_ids
FROM shifts s LEFT JOIN site USING (in_punch_id) LEFT JOIN held USING (in_punch_id)"""

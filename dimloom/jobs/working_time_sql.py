"""DuckDB SQL for the jobs over clock-in times."""

from dimloom.jobs.sql_fragments import hk, initcap, round_double, trim_spaces

_SHIFTS = """shifts AS (
  SELECT DISTINCT employee_id, date_trunc('second', work_date) AS s, hours_worked,
         date_trunc('second', work_date) + to_seconds(CAST(round(hours_worked * 3600) AS BIGINT)) AS e
  FROM attendance
  WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked > 0 AND hours_worked <= 24)"""

WORKING_TIME_BREACHES_SQL = f"""WITH {_SHIFTS},
days AS (
  SELECT employee_id, CAST(s AS DATE) AS day, min(s) AS s, max(e) AS e, max({round_double('hours_worked')}) AS hours
  FROM shifts GROUP BY 1, 2),
judged AS (
  SELECT d.employee_id, d.day,
         date_diff('second', (SELECT max(p.e) FROM days p WHERE p.employee_id = d.employee_id AND p.day < d.day), d.s) AS rest,
         (SELECT sum(p.hours) FROM days p
          WHERE p.employee_id = d.employee_id AND p.day BETWEEN d.day - 6 AND d.day) AS week
  FROM days d)
SELECT employee_id, day, rest, week, coalesce(rest < 11 * 3600, false) AS short_rest, week > 48 AS long_week
FROM judged WHERE rest < 11 * 3600 OR week > 48"""

#: The number present can only reach its peak when someone arrives or at midnight.
PEAK_PRESENCE_BY_LOCATION_SQL = f"""WITH {_SHIFTS},
placed AS (
  SELECT s.employee_id, {hk('l.location_id')} AS location_hk, s.s, s.e
  FROM shifts s LEFT JOIN employees m ON m.employee_id = s.employee_id
  LEFT JOIN (SELECT DISTINCT location_id FROM office_locations) l ON l.location_id = m.location_id
  WHERE s.e > s.s),
pieces AS (
  SELECT employee_id, coalesce(location_hk, '') AS place, CAST(s AS DATE) AS day, s,
         least(e, CAST(CAST(s AS DATE) + 1 AS TIMESTAMP)) AS e FROM placed
  UNION
  SELECT employee_id, coalesce(location_hk, ''), CAST(CAST(s AS DATE) + 1 AS DATE), CAST(CAST(s AS DATE) + 1 AS TIMESTAMP), e
  FROM placed WHERE e > CAST(CAST(s AS DATE) + 1 AS TIMESTAMP)),
moments AS (SELECT DISTINCT place, day, s AS moment FROM pieces),
present AS (
  SELECT m.place, m.day, m.moment, count(DISTINCT p.employee_id) AS n
  FROM moments m JOIN pieces p ON p.place = m.place AND p.day = m.day AND p.s <= m.moment AND m.moment < p.e GROUP BY 1, 2, 3),
peaks AS (SELECT * FROM present QUALIFY row_number() OVER (PARTITION BY place, day ORDER BY n DESC, moment) = 1),
seen AS (SELECT place, day, count(DISTINCT employee_id) AS employees FROM pieces GROUP BY 1, 2),
cities AS (SELECT {hk('location_id')} AS location_hk, max({initcap('city')}) AS city FROM office_locations GROUP BY 1)
SELECT nullif(k.place, ''), k.day, c.city, s.employees, k.n, k.moment
FROM peaks k JOIN seen s ON s.place = k.place AND s.day = k.day LEFT JOIN cities c ON c.location_hk = k.place"""

PAYROLL_ATTENDANCE_RECONCILIATION_SQL = f"""WITH
latest AS (
  SELECT * FROM payroll_transactions QUALIFY row_number() OVER (
    PARTITION BY payroll_id ORDER BY loaded_at DESC, gross_pay DESC NULLS LAST, tax_amount DESC NULLS LAST,
    employee_id DESC NULLS LAST, pay_period_end DESC NULLS LAST) = 1),
pay AS (
  SELECT date_trunc('month', pay_period_end) AS month, employee_id, count(*) AS n FROM latest
  WHERE gross_pay > 0 AND employee_id IS NOT NULL AND pay_period_end IS NOT NULL GROUP BY 1, 2),
work AS (
  SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id, count(DISTINCT CAST(work_date AS DATE)) AS n
  FROM attendance WHERE hours_worked > 0 AND employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY 1, 2),
away AS (
  SELECT date_trunc('month', work_date) AS month, employee_id, count(DISTINCT work_date) AS n FROM leave_records
  WHERE lower({trim_spaces('status')}) = 'approved' AND employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY 1, 2),
months AS (
  SELECT month, employee_id, coalesce(pay.n, 0) AS p, coalesce(work.n, 0) AS w, coalesce(away.n, 0) AS a
  FROM pay FULL JOIN work USING (month, employee_id) FULL JOIN away USING (month, employee_id)),
judged AS (
  SELECT m.month, m.employee_id,
         CASE WHEN p > 0 AND e.employee_id IS NULL THEN 'unknown_employee'
              WHEN p > 0 AND e.termination_date < m.month THEN 'paid_after_leaving'
              WHEN p > 0 AND w = 0 AND a = 0 THEN 'paid_without_work'
              WHEN p = 0 AND w > 0 THEN 'worked_without_pay' END AS finding, p, w, a
  FROM months m LEFT JOIN employees e ON e.employee_id = m.employee_id)
SELECT CAST(month AS DATE), employee_id, finding, p, w, a FROM judged WHERE finding IS NOT NULL"""

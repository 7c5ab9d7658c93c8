"""DuckDB SQL for the report jobs, over views named as the raw sources."""

from dimloom.jobs.sql_fragments import (
    hk,
    initcap,
    iso_date,
    payroll_latest_cte,
    plain_decimal,
    round_double,
    trim_spaces,
    work_fact_cte,
)

ATTENDANCE_LATE_ARRIVALS_SQL = """SELECT * FROM (
  SELECT attendance_id, employee_id, work_date, loaded_at,
         CAST(date_diff('day', CAST(work_date AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
  FROM attendance WHERE work_date IS NOT NULL) WHERE lag_days > 35"""

ATTENDANCE_ORPHANS_SQL = """SELECT a.employee_id, count(*) AS row_count, min(CAST(a.work_date AS DATE)) AS first_day,
       max(CAST(a.work_date AS DATE)) AS last_day
FROM attendance a
WHERE a.employee_id IS NULL OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = a.employee_id)
GROUP BY a.employee_id"""

ATTENDANCE_REPEATED_ROWS_SQL = """SELECT attendance_id, employee_id, work_date, hours_worked, source_system, loaded_at,
       count(*) AS copies
FROM attendance GROUP BY ALL HAVING count(*) >= 2"""

JOB_HISTORY_UNKNOWN_JOBS_SQL = """SELECT h.job_id, count(*) AS history_rows, count(DISTINCT h.employee_id) AS employees
FROM job_history h
WHERE h.job_id IS NULL OR NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = h.job_id)
GROUP BY h.job_id"""

_VALID_HISTORY = f"""valid AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT employee_id, job_id, {iso_date('start_date')} AS s, {iso_date('end_date')} AS e FROM job_history)
  WHERE s IS NOT NULL AND (e IS NULL OR e >= s))"""

JOB_HISTORY_OVERLAPS_SQL = f"""WITH {_VALID_HISTORY},
pairs AS (
  SELECT a.employee_id, count(*) AS overlapping_pairs
  FROM valid a JOIN valid b ON a.employee_id = b.employee_id AND a.rid < b.rid
   AND a.s <= coalesce(b.e, DATE '9999-12-31') AND b.s <= coalesce(a.e, DATE '9999-12-31')
  GROUP BY 1),
rows_per AS (SELECT employee_id, count(*) AS valid_rows FROM valid GROUP BY 1)
SELECT p.employee_id, r.valid_rows, p.overlapping_pairs FROM pairs p JOIN rows_per r USING (employee_id)"""

JOB_TENURE_ISLANDS_SQL = f"""WITH {_VALID_HISTORY},
v AS (SELECT * FROM valid WHERE employee_id IS NOT NULL AND job_id IS NOT NULL),
o AS (
  SELECT *,
    max(CASE WHEN e IS NULL THEN 1 ELSE 0 END) OVER w AS prev_open,
    max(e) OVER w AS prev_end,
    count(*) OVER w AS prev_rows
  FROM v
  WINDOW w AS (PARTITION BY employee_id, job_id ORDER BY s, e NULLS LAST, rid
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (
  SELECT *, CASE WHEN prev_rows = 0 OR (prev_open = 0 AND date_diff('day', prev_end, s) > 1) THEN 1 ELSE 0 END AS new_island
  FROM o),
g AS (
  SELECT *, sum(new_island) OVER (PARTITION BY employee_id, job_id ORDER BY s, e NULLS LAST, rid
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM f)
SELECT employee_id, job_id, min(s) AS tenure_start,
       CASE WHEN max(CASE WHEN e IS NULL THEN 1 ELSE 0 END) = 1 THEN NULL ELSE max(e) END AS tenure_end,
       count(*) AS rows_merged
FROM g GROUP BY employee_id, job_id, island"""

EMPLOYEE_CONTACT_CONFLICTS_SQL = f"""SELECT employee_id, count(DISTINCT lower({trim_spaces('email')})) AS emails, max(lower(email)) AS chosen
FROM employee_contact GROUP BY employee_id HAVING count(DISTINCT lower({trim_spaces('email')})) >= 2"""

_DIM_JOB = f"""dim_job AS (SELECT {hk('job_id')} AS job_hk, max({trim_spaces('job_title')}) AS job_title
  FROM jobs GROUP BY job_id)"""

HOURS_BY_JOB_MONTH_SQL = f"""WITH {work_fact_cte()}, {_DIM_JOB},
per AS (
  SELECT date_trunc('month', work_date) AS month, job_hk, sum(hours_worked) AS hours_worked,
         sum(leave_hours) AS leave_hours, count(*) AS employee_days
  FROM fact GROUP BY 1, 2)
SELECT CAST(p.month AS DATE) AS month, p.job_hk, d.job_title, CAST(p.hours_worked AS DECIMAL(20,2)) AS hours_worked,
       CAST(p.leave_hours AS DECIMAL(20,2)) AS leave_hours, p.employee_days
FROM per p LEFT JOIN dim_job d ON d.job_hk = p.job_hk"""

LEAVE_HOURS_BY_TYPE_MONTH_SQL = f"""WITH l AS (
  SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, lower({trim_spaces('leave_type')}) AS leave_type,
         lower({trim_spaces('status')}) AS status, {plain_decimal('leave_hours')} AS hours, employee_id
  FROM leave_records)
SELECT month, leave_type, status, count(*) AS records, count(*) FILTER (WHERE hours IS NULL) AS unreadable,
       CAST(sum(hours) AS DECIMAL(20,2)) AS leave_hours, count(DISTINCT employee_id) AS employees
FROM l GROUP BY 1, 2, 3"""

HEADCOUNT_BY_DEPARTMENT_LOCATION_SQL = f"""WITH
org AS (
  SELECT {hk('d.department_id')} AS department_hk, {hk('l.location_id')} AS location_hk, e.employment_status
  FROM employees e
  LEFT JOIN (SELECT DISTINCT department_id FROM departments) d ON d.department_id = e.department_id
  LEFT JOIN (SELECT DISTINCT location_id FROM office_locations) l ON l.location_id = e.location_id),
dd AS (SELECT {hk('department_id')} AS department_hk, max({trim_spaces('department_name')}) AS department_name
       FROM departments GROUP BY department_id),
dl AS (SELECT {hk('location_id')} AS location_hk, max({initcap('city')}) AS city FROM office_locations GROUP BY location_id),
c AS (
  SELECT department_hk, location_hk, count(*) AS employees,
         count(*) FILTER (WHERE lower({trim_spaces('employment_status')}) = 'active') AS active
  FROM org GROUP BY 1, 2)
SELECT c.department_hk, c.location_hk, dd.department_name, dl.city, c.employees, c.active
FROM c LEFT JOIN dd ON dd.department_hk = c.department_hk LEFT JOIN dl ON dl.location_hk = c.location_hk"""

WORKFORCE_MONTHLY_SNAPSHOT_SQL = f"""WITH
e AS (
  SELECT {hk('d.department_id')} AS department_hk, hire_date, termination_date
  FROM employees e LEFT JOIN (SELECT DISTINCT department_id FROM departments) d ON d.department_id = e.department_id
  WHERE hire_date IS NOT NULL AND (termination_date IS NULL OR termination_date >= hire_date)),
dd AS (SELECT {hk('department_id')} AS department_hk, max({trim_spaces('department_name')}) AS department_name
       FROM departments GROUP BY department_id),
months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) AS next
  FROM (SELECT unnest(generate_series(date_trunc('month', min(hire_date)), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m
        FROM e)),
c AS (
  SELECT month, department_hk,
         count(*) FILTER (WHERE hire_date < next AND (termination_date IS NULL OR termination_date >= next)) AS headcount,
         count(*) FILTER (WHERE hire_date >= month AND hire_date < next) AS hires,
         count(*) FILTER (WHERE termination_date >= month AND termination_date < next) AS leavers
  FROM months CROSS JOIN e GROUP BY 1, 2)
SELECT month, c.department_hk, department_name, headcount, hires, leavers
FROM c LEFT JOIN dd ON dd.department_hk = c.department_hk WHERE headcount + hires + leavers > 0"""

EMPLOYEE_MONTHLY_WORK_SUMMARY_SQL = f"""WITH {work_fact_cte()}
SELECT employee_hk, CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS days,
       CAST(sum(hours_worked) AS DECIMAL(20,2)) AS hours_worked, CAST(sum(leave_hours) AS DECIMAL(20,2)) AS leave_hours,
       count(DISTINCT job_hk) AS jobs
FROM fact GROUP BY 1, 2"""

PAYROLL_TOTALS_BY_MONTH_SQL = f"""WITH {payroll_latest_cte()}
SELECT pay_period_end, currency, count(*) AS lines, CAST(sum(gross_pay) AS DECIMAL(22,2)) AS gross_pay,
       CAST(sum(tax_amount) AS DECIMAL(22,2)) AS tax_amount, CAST(sum(net_pay) AS DECIMAL(22,2)) AS net_pay
FROM payroll_latest GROUP BY 1, 2"""

LABOUR_COST_BY_DEPARTMENT_MONTH_SQL = f"""WITH {payroll_latest_cte()},
staff AS (
  SELECT e.employee_id, max({hk('d.department_id')}) AS department_hk
  FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id GROUP BY 1),
dd AS (SELECT {hk('department_id')} AS department_hk, max({trim_spaces('department_name')}) AS department_name
       FROM departments GROUP BY department_id),
lines AS (
  SELECT CAST(date_trunc('month', p.pay_period_end) AS DATE) AS month, s.department_hk, p.currency, p.employee_id, p.gross_pay
  FROM payroll_latest p LEFT JOIN staff s ON s.employee_id = p.employee_id),
days AS (
  SELECT employee_id, CAST(work_date AS DATE) AS day, max({round_double('hours_worked')}) AS hours
  FROM attendance GROUP BY 1, 2),
pay AS (
  SELECT month, department_hk, currency, count(DISTINCT employee_id) AS employees, sum(gross_pay) AS gross_pay
  FROM lines GROUP BY 1, 2, 3),
work AS (
  SELECT l.month, l.department_hk, l.currency, sum(hours) AS hours
  FROM (SELECT DISTINCT month, department_hk, currency, employee_id FROM lines) l
  JOIN days d ON d.employee_id = l.employee_id AND date_trunc('month', d.day) = l.month
  GROUP BY 1, 2, 3)
SELECT p.month, p.department_hk, p.currency, dd.department_name, p.employees,
       CAST(p.gross_pay AS DECIMAL(22,2)) AS gross_pay, CAST(w.hours AS DECIMAL(20,2)) AS hours_worked,
       CASE WHEN w.hours <> 0 THEN CAST(p.gross_pay AS DOUBLE) / CAST(w.hours AS DOUBLE) END AS cost_per_hour
FROM pay p
LEFT JOIN work w ON w.month = p.month AND w.department_hk IS NOT DISTINCT FROM p.department_hk
                AND w.currency IS NOT DISTINCT FROM p.currency
LEFT JOIN dd ON dd.department_hk = p.department_hk"""

WORK_FACT_SPLIT_SHIFT_HOURS_SQL = f"""WITH records AS (
  SELECT DISTINCT attendance_id, employee_id, work_date, hours_worked, source_system FROM attendance),
per_day AS (
  SELECT employee_id, CAST(work_date AS DATE) AS work_date, count(*) AS clock_ins,
         max({round_double('hours_worked')}) AS largest_hours,
         CAST(sum({round_double('hours_worked')}) AS DECIMAL(20,2)) AS total_hours
  FROM records GROUP BY 1, 2)
SELECT employee_id, work_date, clock_ins, largest_hours, total_hours,
       CAST(total_hours - largest_hours AS DECIMAL(21,2)) AS dropped_hours
FROM per_day WHERE clock_ins >= 2"""

ATTENDANCE_SOURCE_SYSTEM_MIX_SQL = f"""SELECT CAST(date_trunc('month', CAST(work_date AS DATE)) AS DATE) AS month,
       lower({trim_spaces('source_system')}) AS source_system, count(*) AS rows,
       count(DISTINCT employee_id) AS employees
FROM attendance GROUP BY 1, 2"""

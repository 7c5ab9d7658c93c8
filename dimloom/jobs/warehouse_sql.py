"""DuckDB SQL for the warehouse jobs, over views named as the raw sources."""

from dimloom.jobs.sql_fragments import (
    dim_employee_cte,
    fact_payroll_cte,
    hk,
    initcap,
    iso_date,
    payroll_latest_cte,
    trim_spaces,
    work_fact_cte,
    work_fact_ctes,
)

FACT_EMPLOYEE_WORK_SQL = f"WITH {work_fact_cte()}\nSELECT * FROM fact"

FACT_EMPLOYEE_WORK_NATURAL_GRAIN_SQL = f"""WITH {work_fact_ctes()}
SELECT work_date, employee_id, employee_hk, job_hk, hours_worked, leave_hours FROM per_day"""

FACT_EMPLOYEE_WORK_TRAILING_SQL = f"""WITH
att AS (SELECT * FROM attendance WHERE work_date >= TIMESTAMP '2024-05-31 00:00:00'),
lv AS (SELECT * FROM leave_records WHERE work_date >= DATE '2024-05-06'),
{work_fact_cte('att', 'lv')}
SELECT * FROM fact"""

FACT_WORK_MISSING_OPTIONAL_SOURCES_SQL = f"""WITH
worked AS (
  SELECT employee_id, CAST(work_date AS DATE) AS work_date,
         max(TRY_CAST(CAST(hours_worked AS VARCHAR) AS DECIMAL(10,2))) AS hours_worked
  FROM attendance GROUP BY 1, 2),
emp_ids AS (SELECT DISTINCT employee_id FROM employees),
per_day AS (
  SELECT w.work_date, w.employee_id, {hk('e.employee_id')} AS employee_hk, w.hours_worked
  FROM worked w LEFT JOIN emp_ids e ON e.employee_id = w.employee_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_hk, work_date
                               ORDER BY hours_worked DESC NULLS LAST, employee_id ASC NULLS LAST) AS rn
  FROM per_day)
SELECT work_date, employee_hk, CAST(NULL AS VARCHAR) AS job_hk, hours_worked,
       CAST(0 AS DECIMAL(10,2)) AS leave_hours
FROM ranked WHERE rn = 1"""

DIM_EMPLOYEE_SQL = f"WITH {dim_employee_cte()}\nSELECT * FROM dim_employee"

DIM_EMPLOYEE_MISSING_PERSONAL_SQL = f"""WITH
no_personal AS (
  SELECT CAST(NULL AS BIGINT) AS employee_id, CAST(NULL AS VARCHAR) AS first_name,
         CAST(NULL AS VARCHAR) AS last_name, CAST(NULL AS VARCHAR) AS gender,
         CAST(NULL AS VARCHAR) AS birth_date WHERE false),
{dim_employee_cte('no_personal')}
SELECT * FROM dim_employee"""

DIM_DEPARTMENT_SQL = f"""SELECT {hk('department_id')} AS department_hk, max({trim_spaces('department_name')}) AS department_name
FROM departments GROUP BY department_id"""

DIM_JOB_SQL = f"""SELECT {hk('job_id')} AS job_hk, max({trim_spaces('job_title')}) AS job_title
FROM jobs GROUP BY job_id"""

DIM_LOCATION_SQL = f"""SELECT {hk('location_id')} AS location_hk, max({initcap('city')}) AS city
FROM office_locations GROUP BY location_id"""

DIM_DATE_SQL = """SELECT DISTINCT CAST(strftime(CAST(work_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(work_date AS DATE) AS date_value
FROM attendance"""

FACT_PAYROLL_SQL = f"WITH {fact_payroll_cte()}\nSELECT * FROM fact_payroll"

PAYROLL_LATEST_CORRECTION_SQL = f"WITH {payroll_latest_cte()}\nSELECT * FROM payroll_latest"

JOB_IN_EFFECT_ASOF_SQL = f"""WITH
hist AS (
  SELECT employee_id, job_id, {iso_date('start_date')} AS start_date, {iso_date('end_date')} AS end_date
  FROM job_history),
att AS (SELECT row_number() OVER () AS rid, attendance_id, employee_id, CAST(work_date AS DATE) AS day FROM attendance),
matched AS (
  SELECT a.rid, h.job_id, h.start_date,
         row_number() OVER (PARTITION BY a.rid ORDER BY h.start_date DESC, h.job_id DESC NULLS LAST) AS rn
  FROM att a JOIN hist h ON h.employee_id = a.employee_id AND h.start_date <= a.day
   AND (h.end_date IS NULL OR a.day <= h.end_date))
SELECT a.attendance_id, a.employee_id, a.day, m.job_id, m.start_date AS job_start
FROM att a LEFT JOIN matched m ON m.rid = a.rid AND m.rn = 1"""

JOB_HISTORY_CURRENT_JOB_SQL = f"""WITH
hist AS (
  SELECT employee_id, job_id, {iso_date('start_date')} AS start_date, {iso_date('end_date')} AS end_date
  FROM job_history),
cur AS (
  SELECT employee_id, job_id,
         row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, job_id DESC NULLS LAST) AS rn
  FROM hist WHERE start_date IS NOT NULL AND start_date <= DATE '2024-06-30'
   AND (end_date IS NULL OR DATE '2024-06-30' <= end_date)),
titles AS (SELECT job_id, max({trim_spaces('job_title')}) AS job_title FROM jobs GROUP BY 1)
SELECT e.employee_id, c.job_id, t.job_title
FROM employees e LEFT JOIN cur c ON c.employee_id = e.employee_id AND c.rn = 1
LEFT JOIN titles t ON t.job_id = c.job_id"""

PAYROLL_FACT_BY_EMPLOYEE_SQL = f"""WITH {payroll_latest_cte()}
SELECT {hk('p.payroll_id')} AS payroll_fact_hk, p.payroll_id, {hk('e.employee_id')} AS employee_hk,
       CAST(strftime(p.pay_period_end, '%Y%m%d') AS INTEGER) AS period_key,
       p.gross_pay, p.tax_amount, p.net_pay, p.currency
FROM payroll_latest p LEFT JOIN (SELECT DISTINCT employee_id FROM employees) e ON e.employee_id = p.employee_id"""

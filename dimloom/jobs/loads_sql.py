"""DuckDB SQL for the loading jobs: what the stored tables hold afterwards."""

from dimloom.jobs.sql_fragments import dim_employee_cte, fact_payroll_cte, hk, work_fact_cte

_CUT_EMPLOYEE = "TIMESTAMP '2024-03-01 00:00:00'"
_CUT_LOAD = "TIMESTAMP '2024-04-01 00:00:00'"

_EMPLOYEE_SNAPSHOTS = f"""
p_old AS (SELECT * FROM employee_personal WHERE updated_at < {_CUT_EMPLOYEE}),
c_old AS (SELECT * FROM employee_contact WHERE updated_at < {_CUT_EMPLOYEE}),
changed AS (
  SELECT employee_id FROM employee_personal WHERE updated_at >= {_CUT_EMPLOYEE}
  UNION SELECT employee_id FROM employee_contact WHERE updated_at >= {_CUT_EMPLOYEE}),
{dim_employee_cte('p_old', 'c_old', 'old_')},
{dim_employee_cte(p='new_')},
batch AS (SELECT * FROM new_dim_employee WHERE employee_id IN (SELECT employee_id FROM changed))"""

DIM_EMPLOYEE_UPSERT_SQL = f"""WITH {_EMPLOYEE_SNAPSHOTS}
SELECT * FROM old_dim_employee WHERE employee_hk NOT IN (SELECT employee_hk FROM batch)
UNION ALL SELECT * FROM batch"""


def _changed_values(cut: str, stored: str, batch: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT DATE '{cut}' AS load_cut, employee_hk, '{c}' AS column_name,
       CAST(o.{c} AS VARCHAR) AS old_value, CAST(n.{c} AS VARCHAR) AS new_value
FROM {stored} o JOIN {batch} n USING (employee_hk) WHERE o.{c} IS DISTINCT FROM n.{c}"""
        for c in ("first_name", "last_name", "gender", "birth_date", "email")
    )


DIM_EMPLOYEE_OVERWRITES_SQL = f"""WITH
updated AS (SELECT employee_id, updated_at FROM employee_personal
            UNION ALL SELECT employee_id, updated_at FROM employee_contact),
per_march AS (SELECT * FROM employee_personal WHERE updated_at < TIMESTAMP '2024-03-01'),
con_march AS (SELECT * FROM employee_contact WHERE updated_at < TIMESTAMP '2024-03-01'),
per_may AS (SELECT * FROM employee_personal WHERE updated_at < TIMESTAMP '2024-05-01'),
con_may AS (SELECT * FROM employee_contact WHERE updated_at < TIMESTAMP '2024-05-01'),
{dim_employee_cte('per_march', 'con_march', 'march_')},
{dim_employee_cte('per_may', 'con_may', 'may_')},
{dim_employee_cte(p='last_')},
first_batch AS (SELECT * FROM may_dim_employee WHERE employee_id IN (
  SELECT employee_id FROM updated WHERE updated_at >= TIMESTAMP '2024-03-01' AND updated_at < TIMESTAMP '2024-05-01')),
second_batch AS (SELECT * FROM last_dim_employee WHERE employee_id IN (
  SELECT employee_id FROM updated WHERE updated_at >= TIMESTAMP '2024-05-01')),
loaded AS (SELECT * FROM march_dim_employee WHERE employee_hk NOT IN (SELECT employee_hk FROM first_batch)
           UNION ALL SELECT * FROM first_batch)
{_changed_values('2024-03-01', 'march_dim_employee', 'first_batch')}
UNION ALL {_changed_values('2024-05-01', 'loaded', 'second_batch')}"""

DIM_EMPLOYEE_MERGE_METRICS_SQL = f"""WITH {_EMPLOYEE_SNAPSHOTS},
j AS (
  SELECT t.employee_hk AS t_key, b.employee_hk AS b_key,
         (t.employee_id IS NOT DISTINCT FROM b.employee_id AND t.first_name IS NOT DISTINCT FROM b.first_name
          AND t.last_name IS NOT DISTINCT FROM b.last_name AND t.gender IS NOT DISTINCT FROM b.gender
          AND t.birth_date IS NOT DISTINCT FROM b.birth_date AND t.email IS NOT DISTINCT FROM b.email) AS same
  FROM old_dim_employee t FULL OUTER JOIN batch b ON t.employee_hk = b.employee_hk),
m AS (
  SELECT count(*) FILTER (WHERE b_key IS NOT NULL AND t_key IS NULL) AS inserted,
         count(*) FILTER (WHERE b_key IS NOT NULL AND t_key IS NOT NULL AND NOT same) AS updated,
         count(*) FILTER (WHERE b_key IS NOT NULL AND t_key IS NOT NULL AND same) AS unchanged_in_batch,
         count(*) FILTER (WHERE t_key IS NOT NULL AND b_key IS NULL) AS untouched
  FROM j)
SELECT inserted, updated, unchanged_in_batch, untouched,
       inserted + updated + unchanged_in_batch + untouched AS rows_after FROM m"""

FACT_PAYROLL_APPEND_DEDUP_SQL = f"""WITH
early AS (SELECT * FROM payroll_transactions WHERE loaded_at < {_CUT_LOAD}),
{fact_payroll_cte('early', 'first_')},
{fact_payroll_cte(p='all_')}
SELECT * FROM first_fact_payroll
UNION ALL SELECT * FROM all_fact_payroll WHERE payroll_fact_hk NOT IN (SELECT payroll_fact_hk FROM first_fact_payroll)"""

FACT_PAYROLL_APPEND_PLAIN_SQL = f"""WITH {fact_payroll_cte()}
SELECT * FROM fact_payroll UNION ALL SELECT * FROM fact_payroll"""

_ATT_35 = "attendance WHERE work_date >= TIMESTAMP '2024-05-31 00:00:00'"
_LEAVE_60 = "leave_records WHERE work_date >= DATE '2024-05-06'"

_TARGET_COUNTS_AFTER_EMPLOYEE = """
UNION ALL SELECT 'dim_department', count(DISTINCT department_id) FROM departments
UNION ALL SELECT 'dim_job', count(DISTINCT job_id) FROM jobs
UNION ALL SELECT 'dim_location', count(DISTINCT location_id) FROM office_locations
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT CAST(work_date AS DATE) FROM att)
UNION ALL SELECT 'fact_employee_work', count(*) FROM fact
UNION ALL SELECT 'fact_payroll', count(DISTINCT payroll_id) FROM payroll_transactions"""

WAREHOUSE_FULL_REFRESH_SQL = f"""WITH
att AS (SELECT * FROM {_ATT_35}),
lv AS (SELECT * FROM {_LEAVE_60}),
{work_fact_cte('att', 'lv')}
SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'employee_personal', count(*) FROM employee_personal
UNION ALL SELECT 'employee_contact', count(*) FROM employee_contact
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'office_locations', count(*) FROM office_locations
UNION ALL SELECT 'attendance', count(*) FROM att
UNION ALL SELECT 'leave_records', count(*) FROM lv
UNION ALL SELECT 'job_history', count(*) FROM job_history
UNION ALL SELECT 'payroll_transactions', count(*) FROM payroll_transactions
UNION ALL SELECT 'dim_employee', count(DISTINCT employee_id) FROM employees
{_TARGET_COUNTS_AFTER_EMPLOYEE}"""

WAREHOUSE_RESTART_AFTER_FAILURE_SQL = f"""WITH
att AS (SELECT * FROM {_ATT_35}),
lv AS (SELECT * FROM {_LEAVE_60}),
{work_fact_cte('att', 'lv')}
SELECT 'dim_employee' AS table_name, count(DISTINCT employee_id) AS row_count FROM employees
{_TARGET_COUNTS_AFTER_EMPLOYEE}"""

WAREHOUSE_REFRESH_DEGRADED_SQL = f"""WITH
worked AS (SELECT DISTINCT employee_id, CAST(work_date AS DATE) AS work_date FROM attendance),
keyed AS (
  SELECT w.work_date, {hk('e.employee_id')} AS employee_hk FROM worked w
  LEFT JOIN (SELECT DISTINCT employee_id FROM employees) e ON e.employee_id = w.employee_id)
SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'employee_personal', count(*) FROM employee_personal
UNION ALL SELECT 'employee_contact', count(*) FROM employee_contact
UNION ALL SELECT 'attendance', count(*) FROM attendance
UNION ALL SELECT 'dim_employee', count(DISTINCT employee_id) FROM employees
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT CAST(work_date AS DATE) FROM attendance)
UNION ALL SELECT 'fact_employee_work', count(*) FROM (SELECT DISTINCT employee_hk, work_date FROM keyed)"""

WAREHOUSE_INCREMENTAL_REFRESH_SQL = f"""WITH
att1 AS (SELECT * FROM attendance WHERE loaded_at < {_CUT_LOAD}),
lv1 AS (SELECT * FROM leave_records WHERE loaded_at < {_CUT_LOAD}),
{work_fact_cte('att1', 'lv1', 'r1_')},
{work_fact_cte(p='r2_')}
SELECT 'dim_employee' AS table_name, count(DISTINCT employee_id) AS row_count FROM employees
UNION ALL SELECT 'dim_department', count(DISTINCT department_id) FROM departments
UNION ALL SELECT 'dim_job', count(DISTINCT job_id) FROM jobs
UNION ALL SELECT 'dim_location', count(DISTINCT location_id) FROM office_locations
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT CAST(work_date AS DATE) FROM attendance)
UNION ALL SELECT 'fact_employee_work', count(*) FROM (
  SELECT employee_hk, work_date FROM r1_fact UNION SELECT employee_hk, work_date FROM r2_fact)
UNION ALL SELECT 'fact_payroll', count(DISTINCT payroll_id) FROM payroll_transactions"""

WAREHOUSE_LOAD_METRICS_SQL = f"""WITH
att1 AS (SELECT * FROM attendance WHERE loaded_at < {_CUT_LOAD}),
lv1 AS (SELECT * FROM leave_records WHERE loaded_at < {_CUT_LOAD}),
{work_fact_cte('att1', 'lv1', 'r1_')},
{work_fact_cte(p='r2_')},
d1 AS (SELECT DISTINCT CAST(work_date AS DATE) AS d FROM att1),
d2 AS (SELECT DISTINCT CAST(work_date AS DATE) AS d FROM attendance),
g1 AS (SELECT employee_hk, work_date FROM r1_fact),
g2 AS (SELECT employee_hk, work_date FROM r2_fact),
p1 AS (SELECT DISTINCT payroll_id FROM payroll_transactions WHERE loaded_at < {_CUT_LOAD}),
p2 AS (SELECT DISTINCT payroll_id FROM payroll_transactions)
SELECT 'dim_employee' AS table_name, 0 AS inserted, 0 AS updated, count(DISTINCT employee_id) AS unchanged,
       count(DISTINCT employee_id) AS rows_after FROM employees
UNION ALL SELECT 'dim_department', 0, 0, count(DISTINCT department_id), count(DISTINCT department_id) FROM departments
UNION ALL SELECT 'dim_job', 0, 0, count(DISTINCT job_id), count(DISTINCT job_id) FROM jobs
UNION ALL SELECT 'dim_location', 0, 0, count(DISTINCT location_id), count(DISTINCT location_id) FROM office_locations
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (SELECT d FROM d2 EXCEPT SELECT d FROM d1)), 0,
       (SELECT count(*) FROM d1), (SELECT count(*) FROM d2)
UNION ALL SELECT 'fact_employee_work',
       (SELECT count(*) FROM (SELECT * FROM g2 EXCEPT SELECT * FROM g1)), 0,
       (SELECT count(*) FROM (SELECT * FROM g2 INTERSECT SELECT * FROM g1)),
       (SELECT count(*) FROM (SELECT * FROM g1 UNION SELECT * FROM g2))
UNION ALL SELECT 'fact_payroll', (SELECT count(*) FROM (SELECT * FROM p2 EXCEPT SELECT * FROM p1)), 0,
       (SELECT count(*) FROM p1), (SELECT count(*) FROM p2)"""

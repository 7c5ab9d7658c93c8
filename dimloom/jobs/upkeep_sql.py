"""DuckDB SQL for the jobs that keep a stored warehouse going."""

from dimloom.jobs.sql_fragments import dim_employee_cte, hk, iso_date, trim_spaces, work_fact_cte

_RUNS = [f"2024-{month:02}-05" for month in range(2, 8)]
_DETAILS = ("first_name", "last_name", "gender", "birth_date")


def _seen(day: str, p: str) -> str:
    """What the run of one day sees of attendance, leave and payroll."""
    return f"""
{p}att AS (SELECT * FROM attendance WHERE loaded_at < TIMESTAMP '{day}' AND work_date >= DATE '{day}' - 35),
{p}lv AS (SELECT * FROM leave_records WHERE loaded_at < TIMESTAMP '{day}' AND work_date >= DATE '{day}' - 60)"""


def _stored_after(day: str) -> str:
    """Rows of each target after the run of ``day``: the grains of all runs so far."""
    runs = [run for run in _RUNS if run <= day]
    seen = " UNION ".join(
        f"""SELECT DISTINCT e.employee_id AS known, CAST(a.work_date AS DATE) AS day
FROM attendance a LEFT JOIN employees e ON e.employee_id = a.employee_id
WHERE a.loaded_at < TIMESTAMP '{run}' AND a.work_date >= DATE '{run}' - 35"""
        for run in runs
    )
    counts = {
        "dim_employee": "SELECT count(DISTINCT employee_id) FROM employees",
        "dim_department": "SELECT count(DISTINCT department_id) FROM departments",
        "dim_job": "SELECT count(DISTINCT job_id) FROM jobs",
        "dim_location": "SELECT count(DISTINCT location_id) FROM office_locations",
        "dim_date": f"SELECT count(DISTINCT day) FROM ({seen})",
        "fact_employee_work": f"SELECT count(*) FROM ({seen})",
        "fact_payroll": f"SELECT count(DISTINCT payroll_id) FROM payroll_transactions WHERE loaded_at < TIMESTAMP '{day}'",
    }
    return " UNION ALL ".join(f"SELECT DATE '{day}' AS run_date, '{t}' AS table_name, ({q}) AS n" for t, q in counts.items())


WAREHOUSE_MONTHLY_RUNS_SQL = " UNION ALL ".join(_stored_after(day) for day in _RUNS)

#: Where every target fits into one file.
WAREHOUSE_MAINTENANCE_SQL = f"SELECT table_name, n, 1, n FROM ({_stored_after(_RUNS[-1])})"

WORK_FACT_BACKFILL_SQL = f"""WITH
att_old AS (SELECT * FROM attendance WHERE loaded_at < TIMESTAMP '2024-04-01'),
lv_old AS (SELECT * FROM leave_records WHERE loaded_at < TIMESTAMP '2024-04-01'),
{work_fact_cte('att_old', 'lv_old', 'old_')},
{work_fact_cte(p='new_')}
SELECT * FROM old_fact WHERE (work_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31') IS NOT TRUE
UNION ALL SELECT * FROM new_fact WHERE work_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'"""

WORK_FACT_DRIFT_SQL = f"""WITH
{','.join(_seen(day, f'r{i}_') + ',' + work_fact_cte(f'r{i}_att', f'r{i}_lv', f'r{i}_') for i, day in enumerate(_RUNS))},
{work_fact_cte(p='now_')},
offered AS ({' UNION ALL '.join(f'SELECT *, {i} AS run FROM r{i}_fact' for i in range(len(_RUNS)))}),
stored AS (SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY employee_hk, work_date ORDER BY run) = 1),
s AS (SELECT *, true AS here FROM stored),
c AS (SELECT *, true AS here FROM now_fact)
SELECT coalesce(s.employee_hk, c.employee_hk), coalesce(s.work_date, c.work_date),
       CASE WHEN s.here IS NULL THEN 'missing' WHEN c.here IS NULL THEN 'extra' ELSE 'changed' END AS drift,
       s.job_hk, c.job_hk, s.hours_worked, c.hours_worked, s.leave_hours, c.leave_hours
FROM s FULL JOIN c ON s.employee_hk IS NOT DISTINCT FROM c.employee_hk AND s.work_date IS NOT DISTINCT FROM c.work_date
WHERE s.here IS NULL OR c.here IS NULL OR s.job_hk IS DISTINCT FROM c.job_hk
   OR s.hours_worked IS DISTINCT FROM c.hours_worked OR s.leave_hours IS DISTINCT FROM c.leave_hours"""

DIM_EMPLOYEE_ERASURE_SQL = f"""WITH {dim_employee_cte()},
due AS (SELECT employee_id FROM employees WHERE termination_date < DATE '2019-07-05')
SELECT employee_hk, employee_id,
       {', '.join(f'CASE WHEN employee_id NOT IN (SELECT employee_id FROM due) THEN {c} END' for c in (*_DETAILS, 'email'))}
FROM dim_employee"""

DIM_EMPLOYEE_HISTORY_SQL = f"""WITH
ids AS (SELECT DISTINCT employee_id FROM employees),
cleansed AS (
  SELECT employee_id, updated_at, {trim_spaces('first_name')} AS first_name, {trim_spaces('last_name')} AS last_name,
         upper(gender) AS gender, {iso_date('birth_date')} AS birth_date
  FROM employee_personal),
per AS (
  SELECT * FROM cleansed QUALIFY row_number() OVER (
    PARTITION BY employee_id, updated_at ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in _DETAILS)}) = 1),
con AS (SELECT employee_id, updated_at, max(lower(email)) AS email FROM employee_contact GROUP BY 1, 2),
changes AS (SELECT employee_id, updated_at FROM per UNION SELECT employee_id, updated_at FROM con),
states AS (
  SELECT h.employee_id, h.updated_at, {', '.join(f'p.{c}' for c in _DETAILS)}, c.email
  FROM changes h
  ASOF LEFT JOIN per p ON p.employee_id = h.employee_id AND p.updated_at <= h.updated_at
  ASOF LEFT JOIN con c ON c.employee_id = h.employee_id AND c.updated_at <= h.updated_at),
versions AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in (*_DETAILS, 'email'))})
SELECT {hk('i.employee_id')}, i.employee_id, {', '.join((*_DETAILS, 'email'))}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY i.employee_id ORDER BY updated_at) AS valid_to
FROM ids i LEFT JOIN versions v ON v.employee_id = i.employee_id"""

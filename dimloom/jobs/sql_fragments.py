"""DuckDB expressions that restate the library's column rules in SQL.

They are used to write independent SQL versions of the jobs, which the
test-suite runs in DuckDB over the same Parquet files and compares with
the Spark results.
"""

from __future__ import annotations

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?( ?(Z|UTC|[+-][0-9]{2}(:?[0-9]{2})?))?)?$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def iso_date(x: str) -> str:
    """Strict yyyy-MM-dd text (optionally followed by a time) to DATE, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({x}, '{ISO_DATE}') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def round_double(x: str, precision: int = 10) -> str:
    """A double rounded half away from zero from its shortest decimal text."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({precision},2))"


def round_decimal(x: str, precision: int = 12) -> str:
    return f"TRY_CAST({x} AS DECIMAL({precision},2))"


def plain_decimal(x: str) -> str:
    """Typed-in text: white space stripped, plain decimals only, to DECIMAL(10,2)."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{PLAIN_DECIMAL}') THEN TRY_CAST({t} AS DECIMAL(10,2)) END)"


def hk(x: str) -> str:
    """Hash key: SHA-256 hex of the value's text; NULL stays NULL."""
    return f"(CASE WHEN {x} IS NOT NULL THEN sha256(CAST({x} AS VARCHAR)) END)"


def trim_spaces(x: str) -> str:
    return f"trim({x}, ' ')"


def initcap(x: str) -> str:
    """Split at U+0020, upper-case each piece's first character, lower-case the rest."""
    return (
        f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(string_split({x}, ' '), "
        f"lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') END)"
    )


def work_fact_ctes(attendance: str = "attendance", leave: str = "leave_records", p: str = "") -> str:
    """CTEs ending in ``per_day``: one row per (employee_id, day) with keys, hours and leave."""
    return f"""
{p}worked AS (
  SELECT employee_id, CAST(work_date AS DATE) AS work_date,
         max({round_double('hours_worked')}) AS hours_worked
  FROM {attendance} GROUP BY 1, 2),
{p}away AS (
  SELECT employee_id, CAST(work_date AS DATE) AS work_date, max({plain_decimal('leave_hours')}) AS leave_hours
  FROM {leave} WHERE employee_id IS NOT NULL AND work_date IS NOT NULL GROUP BY 1, 2),
{p}hist AS (
  SELECT employee_id, job_id, {iso_date('start_date')} AS start_date, {iso_date('end_date')} AS end_date
  FROM job_history),
{p}in_effect AS (
  SELECT w.employee_id, w.work_date, h.job_id,
         row_number() OVER (PARTITION BY w.employee_id, w.work_date
                            ORDER BY h.start_date DESC, h.job_id DESC NULLS LAST) AS rn
  FROM {p}worked w JOIN {p}hist h
    ON h.employee_id = w.employee_id AND h.start_date <= w.work_date
   AND (h.end_date IS NULL OR w.work_date <= h.end_date)),
{p}job_ids AS (SELECT DISTINCT job_id FROM jobs),
{p}emp_ids AS (SELECT DISTINCT employee_id FROM employees),
{p}per_day AS (
  SELECT w.work_date, w.employee_id,
         {hk('e.employee_id')} AS employee_hk,
         {hk('j.job_id')} AS job_hk,
         w.hours_worked,
         CAST(coalesce(a.leave_hours, 0) AS DECIMAL(10,2)) AS leave_hours
  FROM {p}worked w
  LEFT JOIN {p}away a ON a.employee_id = w.employee_id AND a.work_date = w.work_date
  LEFT JOIN {p}in_effect ie ON ie.employee_id = w.employee_id AND ie.work_date = w.work_date AND ie.rn = 1
  LEFT JOIN {p}job_ids j ON j.job_id = ie.job_id
  LEFT JOIN {p}emp_ids e ON e.employee_id = w.employee_id)"""


def work_fact_select(p: str = "") -> str:
    """Final step of the work fact at the hash grain, over ``per_day``."""
    return f"""
{p}ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_hk, work_date
                               ORDER BY hours_worked DESC NULLS LAST, employee_id ASC NULLS LAST) AS rn
  FROM {p}per_day),
{p}fact AS (SELECT work_date, employee_hk, job_hk, hours_worked, leave_hours FROM {p}ranked WHERE rn = 1)"""


def work_fact_cte(attendance: str = "attendance", leave: str = "leave_records", p: str = "") -> str:
    """``WITH`` body defining ``fact``: the work fact over the given attendance and leave."""
    return work_fact_ctes(attendance, leave, p) + "," + work_fact_select(p)


def dim_employee_cte(personal: str = "employee_personal", contact: str = "employee_contact", p: str = "") -> str:
    """CTEs ending in ``dim_employee`` built from the given personal and contact relations."""
    return f"""
{p}ids AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL),
{p}per AS (
  SELECT employee_id, {trim_spaces('first_name')} AS first_name, {trim_spaces('last_name')} AS last_name,
         upper(gender) AS gender, {iso_date('birth_date')} AS birth_date
  FROM {personal}),
{p}per_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY first_name DESC NULLS LAST,
           last_name DESC NULLS LAST, gender DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn
    FROM {p}per) WHERE rn = 1),
{p}mail AS (SELECT employee_id, max(lower(email)) AS email FROM {contact} GROUP BY 1),
{p}dim_employee AS (
  SELECT {hk('i.employee_id')} AS employee_hk, i.employee_id, p.first_name, p.last_name, p.gender,
         p.birth_date, m.email
  FROM {p}ids i LEFT JOIN {p}per_best p ON p.employee_id = i.employee_id
  LEFT JOIN {p}mail m ON m.employee_id = i.employee_id)"""


def fact_payroll_cte(payroll: str = "payroll_transactions", p: str = "") -> str:
    """CTEs ending in ``fact_payroll``."""
    return f"""
{p}rounded AS (
  SELECT payroll_id, {round_decimal('gross_pay')} AS gross_pay, {round_decimal('tax_amount')} AS tax_amount
  FROM {payroll}),
{p}with_net AS (SELECT *, CAST(gross_pay - tax_amount AS DECIMAL(12,2)) AS net_pay FROM {p}rounded),
{p}fact_payroll AS (
  SELECT {hk('payroll_id')} AS payroll_fact_hk, payroll_id, gross_pay, tax_amount, net_pay FROM (
    SELECT *, row_number() OVER (PARTITION BY payroll_id ORDER BY gross_pay DESC NULLS LAST,
           tax_amount DESC NULLS LAST, net_pay DESC NULLS LAST) AS rn FROM {p}with_net) WHERE rn = 1)"""


def payroll_latest_cte() -> str:
    """CTEs ending in ``payroll_latest``: corrections applied."""
    return f"""
pl_rows AS (
  SELECT payroll_id, employee_id, pay_period_end, {round_decimal('gross_pay')} AS gross_pay,
         {round_decimal('tax_amount')} AS tax_amount, upper({trim_spaces('currency')}) AS currency, loaded_at
  FROM payroll_transactions),
payroll_latest AS (
  SELECT payroll_id, employee_id, pay_period_end, gross_pay, tax_amount,
         CAST(gross_pay - tax_amount AS DECIMAL(12,2)) AS net_pay, currency, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY payroll_id ORDER BY loaded_at DESC, gross_pay DESC NULLS LAST,
           tax_amount DESC NULLS LAST, employee_id DESC NULLS LAST, pay_period_end DESC NULLS LAST,
           currency DESC NULLS LAST) AS rn
    FROM pl_rows) WHERE rn = 1)"""

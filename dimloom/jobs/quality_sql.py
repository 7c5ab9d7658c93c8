"""DuckDB SQL for the validation jobs: the quarantined rows with their reason."""

ATTENDANCE_QUARANTINE_SQL = """WITH t AS (
  SELECT a.attendance_id, a.employee_id, a.work_date, a.hours_worked, a.loaded_at,
    CASE WHEN a.employee_id IS NULL THEN 'null_employee'
         WHEN a.work_date IS NULL THEN 'null_work_date'
         WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = a.employee_id) THEN 'unknown_employee'
         WHEN a.hours_worked IS NULL THEN 'null_hours'
         WHEN a.hours_worked < 0 THEN 'negative_hours'
         WHEN a.hours_worked > 24 THEN 'hours_over_24' END AS reason
  FROM attendance a)
SELECT * FROM t WHERE reason IS NOT NULL"""

ATTENDANCE_CLEAN_SQL = """SELECT a.* FROM attendance a
WHERE a.employee_id IS NOT NULL AND a.work_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = a.employee_id)
  AND a.hours_worked IS NOT NULL AND a.hours_worked >= 0 AND a.hours_worked <= 24"""

PAYROLL_QUARANTINE_SQL = """WITH t AS (
  SELECT payroll_id, employee_id, gross_pay, tax_amount, currency,
    CASE WHEN employee_id IS NULL THEN 'null_employee'
         WHEN gross_pay IS NULL THEN 'null_gross'
         WHEN tax_amount IS NULL THEN 'null_tax'
         WHEN currency IS NULL THEN 'null_currency'
         WHEN abs(tax_amount) > abs(gross_pay) THEN 'tax_exceeds_gross' END AS reason
  FROM payroll_transactions)
SELECT * FROM t WHERE reason IS NOT NULL"""

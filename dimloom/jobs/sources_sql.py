"""DuckDB SQL for the source-reading jobs (run date 2024-07-05)."""

ATTENDANCE_TRAILING_35_DAYS_SQL = "SELECT * FROM attendance WHERE work_date >= TIMESTAMP '2024-05-31 00:00:00'"

LEAVE_TRAILING_60_DAYS_SQL = "SELECT * FROM leave_records WHERE work_date >= DATE '2024-05-06'"

# Column counts of the ten sources as delivered.
LOAD_SOURCES_FILTERED_SQL = """
SELECT 'employees' AS source_name, count(*) AS row_count, 6 AS column_count FROM employees
UNION ALL SELECT 'employee_personal', count(*), 6 FROM employee_personal
UNION ALL SELECT 'employee_contact', count(*), 4 FROM employee_contact
UNION ALL SELECT 'departments', count(*), 3 FROM departments
UNION ALL SELECT 'jobs', count(*), 3 FROM jobs
UNION ALL SELECT 'office_locations', count(*), 3 FROM office_locations
UNION ALL SELECT 'attendance', count(*), 6 FROM attendance WHERE work_date >= TIMESTAMP '2024-05-31 00:00:00'
UNION ALL SELECT 'leave_records', count(*), 8 FROM leave_records WHERE work_date >= DATE '2024-05-06'
UNION ALL SELECT 'job_history', count(*), 4 FROM job_history
UNION ALL SELECT 'payroll_transactions', count(*), 7 FROM payroll_transactions"""

# Needed (source, column) pairs, then what DuckDB finds for each, with its type named as Spark names it.
SOURCE_SCHEMA_CHECK_SQL = """WITH needed(source_name, column_name) AS (VALUES
  ('employees', 'employee_id'),
  ('employee_personal', 'employee_id'), ('employee_personal', 'first_name'), ('employee_personal', 'last_name'),
  ('employee_personal', 'gender'), ('employee_personal', 'birth_date'),
  ('employee_contact', 'employee_id'), ('employee_contact', 'email'),
  ('departments', 'department_id'), ('departments', 'department_name'),
  ('jobs', 'job_id'), ('jobs', 'job_title'),
  ('office_locations', 'location_id'), ('office_locations', 'city'),
  ('attendance', 'employee_id'), ('attendance', 'work_date'), ('attendance', 'hours_worked'),
  ('leave_records', 'employee_id'), ('leave_records', 'work_date'), ('leave_records', 'leave_hours'),
  ('job_history', 'employee_id'), ('job_history', 'job_id'), ('job_history', 'start_date'), ('job_history', 'end_date'),
  ('payroll_transactions', 'payroll_id'), ('payroll_transactions', 'gross_pay'), ('payroll_transactions', 'tax_amount')),
found AS (
  SELECT table_name, lower(column_name) AS column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(data_type) END AS data_type
  FROM information_schema.columns)
SELECT n.source_name, n.column_name, n.source_name = 'employees' AS required, f.column_name IS NOT NULL AS present,
       f.data_type
FROM needed n LEFT JOIN found f ON f.table_name = n.source_name AND f.column_name = n.column_name"""

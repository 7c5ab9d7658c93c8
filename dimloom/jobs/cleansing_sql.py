"""DuckDB SQL for the cleansing jobs, over views named as the raw sources."""

from dimloom.jobs.sql_fragments import iso_date, plain_decimal, trim_spaces

PERSONAL_GENDER_CODES_SQL = f"SELECT employee_id, updated_at, upper({trim_spaces('gender')}) AS gender FROM employee_personal"

CONTACT_EMAIL_NORMALIZED_SQL = f"SELECT employee_id, contact_type, lower({trim_spaces('email')}) AS email FROM employee_contact"

LEAVE_HOURS_PARSED_SQL = f"""SELECT leave_id, employee_id, work_date, leave_hours AS leave_hours_text,
       {plain_decimal('leave_hours')} AS leave_hours
FROM leave_records"""

JOB_HISTORY_DATES_PARSED_SQL = f"""WITH p AS (
  SELECT employee_id, job_id, {iso_date('start_date')} AS start_date, {iso_date('end_date')} AS end_date
  FROM job_history)
SELECT employee_id, job_id, start_date, end_date,
       CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS start_key,
       CAST(strftime(end_date, '%Y%m%d') AS INTEGER) AS end_key
FROM p"""

EMPLOYEE_DAY_HASH_KEY_SQL = """WITH d AS (SELECT DISTINCT employee_id, CAST(work_date AS DATE) AS work_date FROM attendance)
SELECT employee_id, work_date,
       sha256(to_json([CAST(employee_id AS VARCHAR), CAST(work_date AS VARCHAR)])) AS day_hk
FROM d"""

PERSONAL_LATEST_PER_EMPLOYEE_SQL = """SELECT employee_id, first_name, last_name, gender, birth_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, first_name DESC NULLS LAST,
         last_name DESC NULLS LAST, gender DESC NULLS LAST, birth_date DESC NULLS LAST) AS rn
  FROM employee_personal) WHERE rn = 1"""

"""DuckDB SQL for the join jobs, over views named as the raw sources."""

from dimloom.jobs.sql_fragments import hk, trim_spaces

ATTENDANCE_EMPLOYEE_SALTED_JOIN_SQL = """SELECT a.attendance_id, a.employee_id, a.work_date, a.hours_worked,
       e.department_id, e.location_id, e.employment_status
FROM attendance a LEFT JOIN employees e ON e.employee_id = a.employee_id"""

CONTRACTOR_ATTENDANCE_SQL = f"""SELECT a.attendance_id, a.employee_id, a.work_date, a.hours_worked, e.hire_date
FROM attendance a JOIN employees e ON e.employee_id = a.employee_id
WHERE lower({trim_spaces('e.employment_status')}) = 'contractor'"""

LEAVE_WITHOUT_ATTENDANCE_SQL = """SELECT l.leave_id, l.employee_id, l.work_date, l.leave_hours, l.leave_type, l.status
FROM leave_records l
WHERE NOT EXISTS (SELECT 1 FROM attendance a
                  WHERE a.employee_id = l.employee_id AND CAST(a.work_date AS DATE) = l.work_date)"""

EMPLOYEE_ENRICHED_ALL_CONTACTS_SQL = """SELECT e.employee_id, p.first_name, p.last_name, p.gender, p.birth_date, c.email
FROM employees e
LEFT JOIN employee_personal p ON p.employee_id = e.employee_id
LEFT JOIN employee_contact c ON c.employee_id = e.employee_id"""

EMPLOYEE_ORG_LOOKUP_SQL = f"""SELECT e.employee_id, {hk('d.department_id')} AS department_hk, {hk('l.location_id')} AS location_hk
FROM employees e
LEFT JOIN (SELECT DISTINCT department_id FROM departments) d ON d.department_id = e.department_id
LEFT JOIN (SELECT DISTINCT location_id FROM office_locations) l ON l.location_id = e.location_id"""

ATTENDANCE_ON_LEAVE_DAYS_SQL = """SELECT a.attendance_id, l.leave_id, a.employee_id, CAST(a.work_date AS DATE) AS work_date,
       a.hours_worked, l.leave_hours, l.leave_type, l.status
FROM attendance a JOIN leave_records l ON a.employee_id = l.employee_id AND CAST(a.work_date AS DATE) = l.work_date"""

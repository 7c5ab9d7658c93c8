"""Builders of the warehouse's dimensions and facts, and reports over them."""

from dimloom.plans.warehouse import (
    WAREHOUSE_SCHEMAS,
    build_dimensions,
    build_facts,
    dim_date,
    dim_department,
    dim_employee,
    dim_employee_history,
    dim_job,
    dim_location,
    employee_keys,
    fact_employee_work,
    fact_payroll,
    job_history_dates,
    payroll_by_employee,
    payroll_latest,
)

__all__ = [
    "WAREHOUSE_SCHEMAS",
    "build_dimensions",
    "build_facts",
    "dim_date",
    "dim_department",
    "dim_employee",
    "dim_employee_history",
    "dim_job",
    "dim_location",
    "employee_keys",
    "fact_employee_work",
    "fact_payroll",
    "job_history_dates",
    "payroll_by_employee",
    "payroll_latest",
]

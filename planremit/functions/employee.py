"""Column expressions that map employee records to the provider's fields and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    lpad,
    substring,
    translate,
    trim,
    try_element_at,
    when,
)

from planremit.settings import Plan

# Only this many leading characters of the employment type are significant.
EMPLOYMENT_TYPE_WIDTH = 4
SSN_DIGITS = 9

TRIMMED_FIELDS = ("last_name", "first_name", "addr1", "addr2", "city", "zip")
DATE_FIELDS = ("birth_date", "hire_date", "term_date", "adj_hire_date")

# Demographic fields as listed in every file sent to the provider.
PERSON_FIELDS = (
    "last_name",
    "first_name",
    "mi",
    "addr1",
    "addr2",
    "city",
    "state",
    "zip",
    "employee_status_code",
    *DATE_FIELDS,
)


def text_or_empty(value: Column) -> Column:
    """Cast a value to string, replacing null with the empty string."""
    return coalesce(value.cast("string"), lit(""))


def is_blank(col_name: str) -> Column:
    """Return whether a string is null, empty or all spaces."""
    return text_or_empty(trim(col_name)) == ""


def normalize_name(col_name: str) -> Column:
    """Trim and lowercase a name. Blank names become null so that they never match."""
    return when(~is_blank(col_name), lower(trim(col_name)))


def _recode(col_name: str, mapping: Mapping) -> Column:
    map_args = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*map_args), col(col_name))


def in_reported_company(plan: Plan) -> Column:
    """Return whether a row belongs to a company covered by the weekly report."""
    return col("company_no").isin(*plan.companies)


def location_code(plan: Plan) -> Column:
    """Map the company to the provider's location code; null for companies outside the plan."""
    return _recode("company_no", plan.location_by_company)


def provider_status(plan: Plan) -> Column:
    """Map the employment status to the provider's status code; null if unmapped."""
    return _recode("status_code", plan.provider_status)


def is_salaried(plan: Plan) -> Column:
    """Return whether the employee is salaried (credited calendar-based hours); false if unknown."""
    return col("pay_type").eqNullSafe(plan.salaried_pay_type)


def has_excluded_type(plan: Plan) -> Column:
    """Return whether the plan excludes the employment type; false if unknown."""
    type_prefix = trim(substring("empl_type", 1, EMPLOYMENT_TYPE_WIDTH))
    return text_or_empty(type_prefix).endswith(plan.excluded_type_suffix)


def is_excluded(plan: Plan) -> Column:
    """Return whether the plan excludes the employee by department or employment type."""
    return col("dept_no").eqNullSafe(plan.excluded_department) | has_excluded_type(plan)


def eligibility(plan: Plan) -> Column:
    """Return N for excluded employees and Y for all others, including those with missing codes."""
    return when(is_excluded(plan), "N").otherwise("Y")


def _parse_ssn(text: Column) -> Column:
    return when(text.rlike(rf"\A[0-9]{{1,{SSN_DIGITS}}}\z"), text.try_cast("int"))


def reported_ssn() -> Column:
    """Return the SSN in the weekly report's format: an integer without leading zeros."""
    return _parse_ssn(trim("ssn"))


def normalized_ssn() -> Column:
    """Parse the SSN as an integer, ignoring spaces and hyphens.

    Null for non-numeric values and placeholders of nine identical digits, which many people share.
    """
    ssn = _parse_ssn(translate("ssn", " -", ""))
    return when(ssn % 111111111 != 0, ssn)


def zero_pad_ssn(ssn: Column) -> Column:
    """Format an SSN as a string with leading zeros."""
    return lpad(ssn.cast("string"), SSN_DIGITS, "0")


def when_valid_employee_no(value: Column | int | str) -> Column:
    """Return `value` if `employee_no` is positive. Other records get null sponsor identifiers."""
    return when(col("employee_no") > 0, lit(value))


def provider_fields(plan: Plan) -> dict[str, Column]:
    """Return the cleaned and recoded employee fields, for use with `withColumns`."""
    return {
        **{col_name: trim(col_name) for col_name in TRIMMED_FIELDS},
        **{col_name: text_or_empty(col(col_name)) for col_name in DATE_FIELDS},
        "record_type": when_valid_employee_no(plan.record_type),
        "employer_id": when_valid_employee_no(plan.employer_id),
        "payroll_cycle": when_valid_employee_no(plan.payroll_cycle),
        "ssn": reported_ssn(),
        "location_code": location_code(plan),
        "mi": substring(trim("middle_name"), 1, 1),
        "employee_status_code": provider_status(plan),
        "emp_eligibility": eligibility(plan),
    }

"""The provider's 50-column file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from planremit.settings import Plan
from planremit.sinks.csv import parse_csv_files, read_csv

# The layout supports up to six contribution sources and six loans.
SLOTS = range(1, 7)


def _expand_slot_headings(**headings: str) -> dict[str, str]:
    return {
        f"{name}{n}": f"{heading}{n}"
        for n in SLOTS
        for name, heading in headings.items()
    }


# Maps each column name to its CSV header, in file order.
HEADINGS = {
    "record_type": "RecordType",
    "employer_id": "EmployerID",
    "payroll_cycle": "PayrollCycle",
    "period": "Period",
    "ssn": "SSN",
    "location_code": "LocationCode",
    "last_name": "LastName",
    "first_name": "FirstName",
    "mi": "MI",
    "addr1": "Addr1",
    "addr2": "Addr2",
    "city": "City",
    "state": "State",
    "zip": "Zip",
    "zip2": "Zip2",
    "employee_status_code": "EmployeeStatusCode",
    "birth_date": "BirthDate",
    "hire_date": "HireDate",
    "term_date": "TermDate",
    "adj_hire_date": "AdjHireDate",
    "ytd_hours": "YTDHours",
    "period_hours": "PeriodHours",
    "ann_hours": "AnnHours",
    **_expand_slot_headings(source_code="SourceCode", cont_amount="ContAmount"),
    **_expand_slot_headings(loan_number="LoanNumber", loan_pmt="LoanPmt"),
    "reserved": "Reserved",
    "emp_eligibility": "EmpEligibility",
    "employee_no": "EmployeeNo",
}

# Maps measures to layout columns. All contributions use the first source slot, and all loan
# payments use the first loan slot.
_FIGURE_COLUMNS = {
    "annual_hours": "ann_hours",
    "contribution": "cont_amount1",
    "loan_payment": "loan_pmt1",
}


def to_layout(df: DataFrame, plan: Plan, *passthrough_cols: str) -> DataFrame:
    """Format `df` as string columns named after the file's headers, followed by `passthrough_cols`.

    Nulls and missing columns become empty strings. Totals have two decimal places.
    """
    df = df.withColumnsRenamed(_FIGURE_COLUMNS)
    df = df.withColumn("source_code1", lit(plan.source_code))
    string_exprs = {
        name: f"coalesce(CAST({name} AS string), '')" for name in df.columns
    }
    empty_literal = "''"
    fields = [
        f"{string_exprs.get(name, empty_literal)} AS {heading}"
        for name, heading in HEADINGS.items()
    ]
    return df.selectExpr(*fields, *passthrough_cols)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file as strings, mapping its headers back to column names."""
    return read_csv(spark, path, HEADINGS.values()).toDF(*HEADINGS)


def parse_report(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the decrypted files in `content` into the `read_report` columns plus `passthrough_cols`."""
    return parse_csv_files(files, HEADINGS.values(), *passthrough_cols).toDF(
        *HEADINGS, *passthrough_cols
    )

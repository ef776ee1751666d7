"""Schemas for the payroll source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, FractionalType, StringType

# Employee numbers are not unique across companies, so employees need a composite key.
EMPLOYEE_KEY = ["company_no", "employee_no"]
PAY_DATE_KEY = [*EMPLOYEE_KEY, "check_date"]
EMPLOYEE_CODE_KEY = [*EMPLOYEE_KEY, "ded_no"]

# Number of decimal places for hours and monetary amounts.
DECIMAL_SCALE = 2


class MissingColumnError(ValueError):
    """Raised when a source is missing a column declared in its schema."""


@dataclass(frozen=True)
class TableSchema:
    """A table name and a mapping of its column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def types(self, *names: str) -> dict[str, str]:
        """Return the SQL types of the given columns, for use in a derived table's schema."""
        return {name: self.columns[name] for name in names}

    def check(self, df: DataFrame) -> None:
        """Raise if a declared column is missing, since Spark readers would fill it with nulls."""
        actual_columns = {name.lower() for name in df.columns}
        if missing := [name for name in self.columns if name not in actual_columns]:
            raise MissingColumnError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types.

        A value that exceeds its column's decimal scale fails the job, since rounding each row
        would change the totals.
        """
        self.check(df)
        source_types = {field.name.lower(): field.dataType for field in df.schema}
        cast_exprs = (
            f"{self._cast(name, source_types[name])} AS {name}" for name in self.columns
        )
        return df.selectExpr(*cast_exprs)

    def _cast(self, name: str, source_type: DataType) -> str:
        cast_expr = f"CAST({name} AS {self.columns[name]})"
        may_exceed_scale = isinstance(
            source_type, FractionalType | StringType
        ) and not (
            isinstance(source_type, DecimalType) and source_type.scale <= DECIMAL_SCALE
        )
        if not (may_exceed_scale and self.columns[name].startswith("decimal")):
            return cast_expr
        exact_type = (
            "decimal(38,18)"
            if isinstance(source_type, StringType)
            else source_type.simpleString()
        )
        is_lossy = f"try_cast({cast_expr} AS {exact_type}) IS DISTINCT FROM CAST({name} AS {exact_type})"
        error_message = (
            f"{self.name}.{name} holds a value with more than {DECIMAL_SCALE} decimals"
        )
        return f"if({is_lossy}, raise_error('{error_message}'), {cast_expr})"


MASTER = TableSchema(
    "employee_master",
    {
        "mst_id": "bigint",
        "company_no": "bigint",
        "employee_no": "bigint",
        "ssn": "string",
        "last_name": "string",
        "first_name": "string",
        "middle_name": "string",
        "addr1": "string",
        "addr2": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "status_code": "string",
        "birth_date": "int",
        "hire_date": "int",
        "term_date": "int",
        "adj_hire_date": "int",
        "dept_no": "int",
        "empl_type": "string",
        "pay_type": "string",
    },
)

HISTORY = TableSchema(
    "pay_history",
    {
        "company_no": "bigint",
        "employee_no": "bigint",
        "check_date": "int",
        "reg_hours": "decimal(9,2)",
        "ovt_hours": "decimal(9,2)",
        "oth_hours": "decimal(9,2)",
        "posted_at": "timestamp_ntz",
    },
)

DEDUCTIONS = TableSchema(
    "deductions",
    {
        "company_no": "bigint",
        "employee_no": "bigint",
        "check_date": "int",
        "ded_no": "int",
        "amount": "decimal(11,2)",
        "posted_at": "timestamp_ntz",
    },
)

CHANGES = TableSchema(
    "employee_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **MASTER.columns,
    },
)

EXPORT_LINES = TableSchema(
    "deduction_exports",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)

RUNS = TableSchema(
    "report_runs",
    {"run_id": "bigint", "run_date": "date", "started_at": "timestamp_ntz"},
)

COMPANIES = TableSchema(
    "plan_companies",
    {
        "company_no": "bigint",
        "employer_id": "bigint",
        "location_code": "int",
        "payroll_cycle": "int",
        "salaried_week_hours": "int",
    },
)

REPLIES = TableSchema(
    "provider_replies",
    {
        "reply_id": "bigint",
        "period_end": "int",
        "location_code": "int",
        "employee_no": "bigint",
        "period": "int",
        "status": "string",
        "reason": "string",
        "booked_contribution": "decimal(11,2)",
        "booked_loan": "decimal(11,2)",
        "replied_at": "timestamp_ntz",
    },
)

TABLES = (MASTER, HISTORY, DEDUCTIONS, CHANGES, EXPORT_LINES, RUNS, COMPANIES, REPLIES)

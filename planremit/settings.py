"""Retirement plan rules, as a single configuration object accepted by every job."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Jobs never read the system clock, so runs are reproducible. The CLI passes today's date.
DEFAULT_RUN_DATE = date(2021, 8, 16)


@dataclass(frozen=True)
class Plan:
    """Plan configuration: sponsor identifiers, employee coverage, deduction codes and limits."""

    # Sponsor identifiers and codes used in the provider's file.
    record_type: str = "INGWIN8"
    employer_id: int = 771202
    payroll_cycle: int = 7
    source_code: str = "A"
    location_by_company: Mapping[int, int] = field(
        default_factory=lambda: {1: 1, 30: 2}
    )
    provider_status: Mapping[str, str] = field(
        default_factory=lambda: {"A": "A", "I": "T"}
    )

    # Payroll system codes for plan deductions, excluded staff and salaried staff.
    contribution_codes: tuple[int, ...] = (401, 402)
    loan_codes: tuple[int, ...] = (410, 411)
    excluded_department: int = 47
    excluded_type_suffix: str = "P"
    salaried_pay_type: str = "S"

    # Service credit and yearly contribution limits.
    salaried_week_hours: int = 40
    service_year_hours: int = 1000
    year_limit: int = 19500
    catch_up_limit: int = 26000
    catch_up_age: int = 50

    def __post_init__(self) -> None:
        if not self.location_by_company or not self.contribution_codes:
            raise ValueError(
                "a plan needs at least one company and one contribution code"
            )
        if len(set(self.codes)) < len(self.codes):
            raise ValueError(f"a deduction code is listed twice in {self.codes}")

    @property
    def companies(self) -> tuple[int, ...]:
        """The companies that the weekly report covers."""
        return tuple(self.location_by_company)

    @property
    def codes(self) -> tuple[int, ...]:
        """All plan deduction codes, for both contributions and loans."""
        return (*self.contribution_codes, *self.loan_codes)

    @classmethod
    def from_json(cls, text: str) -> Plan:
        """Parse a plan from a JSON object of field values. Omitted fields keep their defaults."""
        config = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        if locations := config.get("location_by_company"):
            config["location_by_company"] = {
                int(company_no): code for company_no, code in locations.items()
            }
        return cls(**config)


PLAN = Plan()

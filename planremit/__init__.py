"""Spark jobs for reporting payroll data to a retirement plan provider."""

from planremit.session import build_session
from planremit.settings import PLAN, Plan
from planremit.window import ReportWindow

__all__ = ["PLAN", "Plan", "ReportWindow", "build_session"]

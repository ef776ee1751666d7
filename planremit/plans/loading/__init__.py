"""Ingestion, validation and profiling of the payroll sources."""

"""Reporting jobs: the weekly report, its variants and the census reports."""

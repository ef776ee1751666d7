"""Ledgers that aggregate hours and plan amounts over time."""

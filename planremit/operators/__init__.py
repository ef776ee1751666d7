"""Reusable DataFrame operators that handle key skew."""

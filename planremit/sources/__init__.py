"""Declared schemas and readers for Parquet tables, export files and databases."""

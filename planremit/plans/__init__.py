"""Batch jobs, grouped by subject.

Each job consists of two functions: a transformation from DataFrames to a DataFrame, and an entry
point `(spark, data_dir, ...)` that reads the payroll tables and writes any output.
"""

"""Structured Streaming jobs that update results incrementally as new payroll files arrive.

Payroll rows can arrive months late and must not be dropped, so these jobs do not use watermarks.
Each call processes the files added since the previous call, updates a stored table and returns it.
"""

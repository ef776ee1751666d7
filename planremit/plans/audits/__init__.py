"""Audits that reconcile withheld amounts with reported amounts."""

"""Data delivery to the provider and reconciliation of its replies."""

"""Sketches, models and forecasts."""

"""Tests for the corpus operators, mostly against brute-force implementations on synthetic data."""

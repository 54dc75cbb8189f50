"""Airline analytics on Spark: from raw extracts to dashboard tables, reports and models."""

__version__ = "0.1.0"

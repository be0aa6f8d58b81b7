"""Tallyhouse: a PySpark payments data warehouse with reporting and fraud analytics."""

__version__ = "0.1.0"

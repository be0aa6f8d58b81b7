"""Shared column expressions for timestamps, business rules, geospatial calculations and JSON."""

"""The star schema and the jobs that maintain its tables."""

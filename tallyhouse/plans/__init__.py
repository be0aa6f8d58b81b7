"""Batch jobs and queries, organized by domain."""

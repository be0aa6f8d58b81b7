"""Data sources and sinks: input files, topics, catalog tables and relational databases."""

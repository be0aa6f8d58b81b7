"""Data quality: source data profiling and warehouse integrity checks."""

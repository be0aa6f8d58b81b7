"""Reports on transaction volume."""

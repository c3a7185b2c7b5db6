"""Data quality checks and data profiling for the store."""

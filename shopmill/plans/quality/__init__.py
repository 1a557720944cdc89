"""Data quality checks for the raw feeds."""

"""Batch jobs, grouped by domain. Each is a function taking a SparkSession and a data directory."""

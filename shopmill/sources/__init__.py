"""Data sources and sinks: input feeds, stored tables and scratch storage."""

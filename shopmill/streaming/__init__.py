"""Structured Streaming jobs whose results are independent of arrival time, batching or restarts."""

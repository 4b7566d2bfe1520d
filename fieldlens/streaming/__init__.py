"""Continuous ingestion of sales lines and calls, and aggregates kept current as they arrive."""

"""Whole reports, saved filter presets and per-territory runs, each one Spark plan."""

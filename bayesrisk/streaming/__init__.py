"""Structured Streaming jobs: incremental binning, scoring and running counts."""

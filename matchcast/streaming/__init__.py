"""Structured Streaming jobs: running counts and profiles, request forecasts, season file ingest."""

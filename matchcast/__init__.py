"""Spark jobs for football match history: ingest, profiles and result forecasts."""

__version__ = "0.1.0"

"""Structured Streaming jobs: landing-folder ingest and continuously updated KPIs."""

"""Structured Streaming jobs: telemetry state, snapshots and alerts, and generation ingest."""

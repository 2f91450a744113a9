"""Structured Streaming jobs: curated readings, the fleet snapshot and request scoring."""

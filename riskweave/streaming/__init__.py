"""Structured Streaming jobs: feed upsert, daily counts, rule alerts and scoring."""

"""Scheduled jobs that run many operators end to end and publish their outputs."""

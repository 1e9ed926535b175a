"""Readers and writers for the transaction, feed, score and model tables."""

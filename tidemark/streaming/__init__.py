"""Structured Streaming jobs over broker-shaped clickstream and log records."""

"""Structured Streaming jobs that keep per-loan tables current."""

"""Loads that follow the raw zone as it grows (Structured Streaming)."""

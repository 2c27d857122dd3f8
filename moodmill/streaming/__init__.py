"""Structured Streaming jobs over the landed post stream."""

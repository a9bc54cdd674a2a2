"""Structured Streaming jobs that keep scores and monitoring tables current."""

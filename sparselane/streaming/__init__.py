"""Structured Streaming jobs over arriving lines, cells, scores and outcomes."""

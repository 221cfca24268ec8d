"""Structured Streaming jobs over line streams."""

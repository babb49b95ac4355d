"""Structured Streaming versions of the registry load and its counters."""

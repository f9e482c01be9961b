"""Structured Streaming versions of the nightly jobs, for sources that deliver continuously."""

"""Nightly jobs that build the raw, history and current tables, quality log, marts and reports."""

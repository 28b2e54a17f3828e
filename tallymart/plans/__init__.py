"""Idempotent batch jobs. Each reads a source, applies operators and writes tables."""

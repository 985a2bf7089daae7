"""Readers and writers: input tables, raw logs, JSON requests and stored job outputs."""

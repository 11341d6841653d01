"""Sinks for line-delimited files, keyed tables and HTTP endpoints."""

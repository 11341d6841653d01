"""Structured Streaming jobs with checkpoint recovery and exactly-once writes."""

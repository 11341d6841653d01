"""Batch jobs that take input DataFrames and write their results to the given output paths."""

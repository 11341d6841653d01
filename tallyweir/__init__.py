"""Windowed event totals, record routing and run monitoring on Apache Spark."""

__version__ = "0.1.0"

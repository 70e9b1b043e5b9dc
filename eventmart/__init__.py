"""Incrementally refresh web analytics event tables on Spark."""

__version__ = "0.1.0"

"""Spark jobs that turn video chart polls into a current-state table, history and reports."""

__version__ = "0.1.0"

"""Sync data lake tables with change data capture (CDC) feeds using plain Spark and Parquet."""

__version__ = "0.1.0"

"""Readers for raw data: the raw zone's Parquet folders and JSON Lines files."""

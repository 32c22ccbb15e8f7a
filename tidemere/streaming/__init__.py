"""Structured Streaming: bookmarks for batch jobs, and sinks for continuous change feeds."""

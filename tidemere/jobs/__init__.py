"""End-to-end jobs, invoked by the CLI, that turn raw data into registered tables."""

"""Load plans built from user-defined settings and the catalog."""

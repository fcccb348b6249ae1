"""Data sources, sinks and file system access."""

"""Data sources: archived logs, CSV export directories and streams."""

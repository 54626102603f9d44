"""Data sources and sinks: CSV exports, data folders, databases and the store."""

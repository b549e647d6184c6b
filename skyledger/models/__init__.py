"""Data models between the raw table and its consumers: hourly staging, hourly enrichment and the three marts."""

"""Data sources and sinks: input folders, the forecast service, Parquet tables and databases."""

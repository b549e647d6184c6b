"""Ingestion of API responses into the raw table: parsing, retries, validation and revisions."""

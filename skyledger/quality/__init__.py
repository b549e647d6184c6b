"""Declarative data quality checks for the warehouse layers, and diagnostics for issues those checks do not cover."""

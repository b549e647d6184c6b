"""Batch jobs: the steps that write to a warehouse, and the order in which they run."""

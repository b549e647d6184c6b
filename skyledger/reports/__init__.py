"""Dashboard metrics, computed from the marts as DataFrames."""

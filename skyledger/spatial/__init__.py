"""Spatial analyses based on city locations."""

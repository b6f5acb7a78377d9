"""Reusable DataFrame transformations for the warehouse, all robust to key skew."""

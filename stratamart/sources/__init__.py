"""Data sources: the four CSV feeds, their landing files, and warehouse extracts."""

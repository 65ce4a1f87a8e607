"""Column-level and numeric helper functions."""

"""Column-level helpers built from Spark's native expressions (no Python per row)."""

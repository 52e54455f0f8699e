"""Column expressions for JSON values, timestamps, units and request paths."""

"""Column expressions for timestamps, ordering and text."""

"""Column expressions for text, paths, timestamps, numbers and class score arrays."""

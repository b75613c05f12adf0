"""Column expressions for text, timestamps, sizes, storage paths and strictly typed JSON."""

"""Domain-agnostic DataFrame operators that take keys and ordering as parameters."""

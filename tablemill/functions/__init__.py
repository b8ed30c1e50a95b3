"""Column expressions and scalar statistical helpers."""

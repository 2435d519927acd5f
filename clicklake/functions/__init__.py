"""Column expressions: JSON field typing and small scalar helpers."""

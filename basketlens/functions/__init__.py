"""Column expressions: scalar helpers and raw-text conversion rules."""

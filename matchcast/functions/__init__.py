"""Column expressions: numeric-text casts, the split key, profile aggregates."""

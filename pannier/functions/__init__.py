"""Column expressions for item arrays, labels, tokens and exact ratios."""

"""Column expressions for text, numbers, dates and product classification rules."""

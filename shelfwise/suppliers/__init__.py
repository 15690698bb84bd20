"""Supplier purchases, returns, terms and sales attribution."""

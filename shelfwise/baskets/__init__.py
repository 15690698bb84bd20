"""Market basket analysis: co-purchased products and substitutes."""

"""Incremental table updates that process new documents without a full rebuild."""

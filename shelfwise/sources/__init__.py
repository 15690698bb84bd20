"""Readers for source tables and spreadsheets, and writers for marts, reports and intermediate results."""

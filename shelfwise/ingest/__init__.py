"""Ingestion of manually maintained spreadsheets into tables."""

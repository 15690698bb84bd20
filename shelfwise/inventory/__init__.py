"""Inventory reports: dead and stale stock, shortages, transfers between shops, turnover and write-offs."""

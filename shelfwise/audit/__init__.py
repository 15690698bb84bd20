"""Ledger reconciliation and cross-report consistency checks."""

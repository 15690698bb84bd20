"""Spark jobs for retail chain assortment analytics."""

__version__ = "0.1.0"

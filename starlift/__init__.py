"""Incremental star-schema loading and CSV to JSON Lines conversion on PySpark."""

__version__ = "0.1.0"

"""Claimloom: a health payer's data platform on PySpark, from JSON feeds to governed marts."""

__version__ = "0.1.0"

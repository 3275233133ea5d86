"""Validate uploaded delimited files against configured rules and merge them into target tables."""

__version__ = "0.1.0"

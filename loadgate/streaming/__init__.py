"""Structured Streaming implementations of the validation checks and the import."""

"""Orchestration of the validation and import pipelines."""

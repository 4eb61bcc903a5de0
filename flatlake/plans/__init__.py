"""Batch jobs, with one package per pipeline stage from fetched pages to the warehouse."""

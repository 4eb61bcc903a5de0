"""Incremental ingestion of new listings from fetched pages."""

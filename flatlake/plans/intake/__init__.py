"""Ingestion of delivered files and scraped batches into the raw store."""

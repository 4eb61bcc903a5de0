"""Data-quality profiles and audits of the raw store."""

"""Spark jobs that turn classified-ad pages into a clean, queryable property market dataset."""

__version__ = "0.1.0"

"""Trends, correlations, a price model and market segments."""

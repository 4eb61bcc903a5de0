"""Parsers for site A's Russian-language listing pages."""

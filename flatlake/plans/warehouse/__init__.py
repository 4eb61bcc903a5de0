"""Load, validate and query the star schema."""

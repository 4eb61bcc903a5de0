"""Market analytics computed from the cleaned extract."""

"""Jobs that transform raw scraped rows into clean, typed listings."""

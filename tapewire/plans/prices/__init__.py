"""Jobs that process the quote archive."""

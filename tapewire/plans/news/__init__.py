"""Jobs that process the news archive."""

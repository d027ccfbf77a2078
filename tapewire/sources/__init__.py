"""Data sources: landed tables, topics, listing files and the quote provider."""

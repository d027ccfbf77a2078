"""Streaming jobs that populate the price table and the sentiment store."""

"""Streaming jobs that keep result tables up to date, however late the data arrives."""

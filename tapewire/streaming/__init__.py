"""Checkpointed Structured Streaming jobs and the live tables they maintain."""

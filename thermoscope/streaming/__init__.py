"""Structured Streaming jobs. Each ``start_*`` function returns its running query."""

"""Data sources and sinks: input tables, topics and output tables."""

"""Structured Streaming jobs. Each takes its sources, sinks and checkpoint as arguments."""

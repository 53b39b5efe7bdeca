"""Structured Streaming pipelines and the keyed tables they update."""

"""Structured Streaming jobs: the live indexer and incrementally maintained views."""

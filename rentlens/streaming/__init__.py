"""Structured Streaming jobs over appended crawl tables."""

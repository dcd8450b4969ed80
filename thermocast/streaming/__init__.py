"""Structured Streaming jobs over the arriving sales and weather feeds."""

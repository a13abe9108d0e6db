"""Structured Streaming jobs over the order-line export and the freight bills."""

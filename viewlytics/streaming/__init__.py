"""Structured Streaming queries: segment views from the message bus and files arriving in the landing zone."""

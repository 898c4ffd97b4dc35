"""Readers: event tables and JSON files, the dated landing zone, and the message bus."""

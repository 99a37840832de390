"""Readers of landed inputs: payload files, listings, coverage cache, request log."""

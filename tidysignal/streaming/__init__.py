"""Incremental ingestion of newly landed payload files (Structured Streaming + batch merges)."""

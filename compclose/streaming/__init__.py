"""Structured Streaming monitors and upserts over arriving extracts."""

"""Structured Streaming versions of the archive and statistics jobs."""

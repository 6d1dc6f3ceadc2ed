"""Structured Streaming refreshes of the stored relations."""

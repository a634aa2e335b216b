"""Structured Streaming: replay, ingest and the live monitor."""

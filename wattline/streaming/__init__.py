"""Structured Streaming jobs: the message log as a stream, kept in a state table and an index."""

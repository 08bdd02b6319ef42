"""Structured Streaming jobs: the board and derived tables kept current as source rows arrive."""
